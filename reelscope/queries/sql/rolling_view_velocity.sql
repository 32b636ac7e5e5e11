-- uses: selected_videos
SELECT filter_id, max(published_at) AS latest_published, count(video_id) AS window_videos, avg(vvi) AS rolling_vvi
FROM dashboard_filters
LEFT JOIN (
    SELECT * FROM selected_videos QUALIFY utc >= max(utc) OVER (PARTITION BY filter_id) - INTERVAL 168 HOURS
) USING (filter_id)
GROUP BY filter_id
