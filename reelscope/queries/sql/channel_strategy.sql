-- uses: timed_videos, channel_scorecard
WITH best_buckets AS (
    SELECT channel_id, duration_bucket AS best_bucket FROM videos
    WHERE duration_bucket IS NOT NULL AND engagement_rate IS NOT NULL
    GROUP BY channel_id, duration_bucket
    QUALIFY count(*) OVER (PARTITION BY channel_id ORDER BY avg(engagement_rate)::DECIMAL(24, 12) DESC) = 1
), best_days AS (
    SELECT channel_id, day_of_week AS best_day FROM timed_videos WHERE engagement_rate IS NOT NULL
    GROUP BY channel_id, day_of_week
    QUALIFY count(*) OVER (PARTITION BY channel_id ORDER BY avg(engagement_rate)::DECIMAL(24, 12) DESC) = 1
)
SELECT channel_id, channel_name, best_bucket, best_day, avg_sentiment,
    CASE WHEN avg_sentiment >= 0.3 THEN 'highly positive' WHEN avg_sentiment >= 0.05 THEN 'moderately positive'
        ELSE 'mixed or negative' END AS tone
FROM channel_scorecard
LEFT JOIN best_buckets USING (channel_id)
LEFT JOIN best_days USING (channel_id)
