-- uses: known_videos
WITH taken AS (
    SELECT *, round((avg(engagement_rate) OVER (PARTITION BY duration_bucket))::DECIMAL(24, 10), 4) AS overall
    FROM known_videos
    WHERE duration_bucket IN ('Short', 'Medium', 'Long', 'Extended')
)
SELECT channel_id, duration_bucket, count(*) AS video_count,
    round(avg(views)) AS avg_views,
    round(avg(engagement_rate)::DECIMAL(24, 10), 4)::DOUBLE AS avg_engagement_rate,
    overall::DOUBLE AS bucket_engagement_rate,
    (avg_engagement_rate::DECIMAL(12, 4) - overall)::DOUBLE AS rate_vs_bucket,
    rank() OVER (PARTITION BY channel_id ORDER BY avg_engagement_rate DESC NULLS FIRST) AS engagement_rank
FROM taken
GROUP BY channel_id, duration_bucket, overall
