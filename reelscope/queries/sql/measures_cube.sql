-- uses: timed_videos
SELECT grouping(channel_id, duration_bucket, month_start)::INTEGER AS rolled_up,
    channel_id, duration_bucket, month_start,
    count(*) AS total_videos,
    sum(views)::BIGINT AS total_views,
    round(avg(engagement_rate)::DECIMAL(24, 10), 2)::DOUBLE AS avg_engagement_rate,
    round(avg(vvi)::DECIMAL(24, 7), 2)::DOUBLE AS avg_vvi,
    round(avg(avg_sentiment)::DECIMAL(24, 11), 4)::DOUBLE AS avg_sentiment
FROM timed_videos
GROUP BY CUBE (channel_id, duration_bucket, month_start)
HAVING total_videos > 0
