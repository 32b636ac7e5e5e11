-- uses: dated_selection, video_measures
WITH best_buckets AS (
    SELECT filter_id, duration_bucket FROM dated_selection WHERE in_channels AND engagement_rate IS NOT NULL
    GROUP BY filter_id, duration_bucket
    QUALIFY count(*) OVER (PARTITION BY filter_id ORDER BY avg(engagement_rate)::DECIMAL(24, 12) DESC) = 1
), best_days AS (
    SELECT day_of_week FROM timed_videos WHERE engagement_rate IS NOT NULL
    GROUP BY day_of_week
    QUALIFY count(*) OVER (ORDER BY avg(engagement_rate)::DECIMAL(24, 12) DESC) = 1
)
SELECT filter_id, best_bucket, best_day, avg_sentiment,
    CASE WHEN avg_sentiment >= 0.3 THEN 'highly positive' WHEN avg_sentiment >= 0.05 THEN 'moderately positive'
        ELSE 'mixed or negative' END AS tone,
    concat('Optimal format: ', best_bucket, ' videos. Best upload day: ', best_day, '. Audience sentiment is ', tone,
        ' (score: ', round(avg_sentiment::DECIMAL(8, 4), 2), ').') AS recommendation
FROM (
    SELECT filter_id, duration_bucket AS best_bucket, (FROM best_days) AS best_day, avg_sentiment
    FROM video_measures
    LEFT JOIN best_buckets USING (filter_id)
)
