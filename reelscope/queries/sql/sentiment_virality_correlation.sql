-- uses: known_videos
WITH pairs AS (
    SELECT avg_sentiment AS x,
        unnest(['vii', 'engagement_rate', 'idr', 'views']) AS metric,
        unnest([vii, engagement_rate, idr, views]) AS y
    FROM known_videos
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY metric ORDER BY x) + (count(*) OVER (PARTITION BY metric, x) - 1) / 2 AS x_rank,
        rank() OVER (PARTITION BY metric ORDER BY y) + (count(*) OVER (PARTITION BY metric, y) - 1) / 2 AS y_rank
    FROM pairs
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT metric, count(x) AS video_count,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
    if(min(x) < max(x) AND min(y) < max(y), corr(x_rank, y_rank), NULL) AS spearman
FROM (SELECT unnest(['vii', 'engagement_rate', 'idr', 'views']) AS metric)
LEFT JOIN ranked USING (metric)
GROUP BY metric
