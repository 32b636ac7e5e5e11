-- uses: selected_videos
SELECT filter_id, duration_bucket,
    coalesce(list_position(['Short', 'Medium', 'Long', 'Extended'], duration_bucket), 5)::INTEGER AS bucket_order,
    count(*) AS video_count,
    avg(views) AS avg_views,
    round(avg(engagement_rate)::DECIMAL(24, 10), 2)::DOUBLE AS avg_engagement_rate
FROM selected_videos
GROUP BY filter_id, duration_bucket
