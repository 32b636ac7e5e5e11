WITH labels (bucket, label) AS (
    VALUES ('Short', '1. Short    (<3 min)'), ('Medium', '2. Medium   (3-10 min)'),
        ('Long', '3. Long     (10-20 min)'), ('Extended', '4. Extended (>20 min)')
)
SELECT label AS duration_bucket,
    count(*) AS video_count,
    round(avg(views)) AS avg_views,
    round(avg(engagement_rate)::DECIMAL(24, 10), 4)::DOUBLE AS avg_engagement_rate,
    round(avg(COLUMNS('^(idr|vii)$'))::DECIMAL(24, 10), 4)::DOUBLE AS 'avg_\1',
    round(avg(vvi)::DECIMAL(24, 7), 2)::DOUBLE AS avg_vvi,
    round(avg(avg_sentiment)::DECIMAL(24, 11), 4)::DOUBLE AS avg_sentiment,
    round(stddev_samp(engagement_rate)::DECIMAL(24, 10), 4)::DOUBLE AS er_stddev,
    rank() OVER (ORDER BY avg_engagement_rate DESC NULLS FIRST) AS engagement_rank,
    rank() OVER (ORDER BY avg_views DESC NULLS FIRST) AS views_rank
FROM videos
JOIN labels ON bucket = videos.duration_bucket
GROUP BY label
