-- uses: crawled_videos, video_durations
-- printf goes by a double's exact binary value; a KPI that does not fit its stored type becomes null.
SELECT *,
    greatest((epoch_us(fetched_at) - epoch_us(published_at)) // 86400000000, 1)::INTEGER AS days_since,
    try_cast(printf('%.4f', if(views > 0, (likes::DOUBLE + comments_count) / views * 100, 0)) AS DECIMAL(10, 4))
        AS engagement_rate,
    try_cast(printf('%.4f', if(likes > 0, comments_count / likes * 100, 0)) AS DECIMAL(10, 4)) AS idr,
    try_cast(printf('%.4f', if(views > 0, (likes::DOUBLE + 3 * comments_count) / views * 100, 0)) AS DECIMAL(10, 4))
        AS vii,
    try_cast(printf('%.2f', views / days_since) AS DECIMAL(10, 2)) AS vvi,
    engagement_rate + idr + vii + vvi IS NOT NULL AS fits
FROM crawled_videos
JOIN video_durations USING (crawl_id, video_id)
