-- uses: selected_videos
SELECT filter_id,
    count(video_id) AS total_videos,
    sum(views)::BIGINT AS total_views,
    round(avg(engagement_rate)::DECIMAL(24, 10), 2)::DOUBLE AS avg_engagement_rate,
    round(avg(vvi)::DECIMAL(24, 7), 2)::DOUBLE AS avg_vvi,
    round(
        fsum((coalesce(likes, 0) + 3e0 * coalesce(comments_count, 0)) / nullif(views, 0) * 100)::DECIMAL(30, 9), 2
    )::DOUBLE AS total_virality,
    round(avg(idr)::DECIMAL(24, 10), 2)::DOUBLE AS avg_idr,
    round(avg(avg_sentiment)::DECIMAL(24, 11), 4)::DOUBLE AS avg_sentiment,
    coalesce(total_views / total_videos, 0) AS views_per_video
FROM dashboard_filters
LEFT JOIN selected_videos USING (filter_id)
GROUP BY filter_id
