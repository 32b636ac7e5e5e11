-- uses: known_videos
SELECT ['Q1 — Most Positive', 'Q2 — Positive', 'Q3 — Neutral/Mixed', 'Q4 — Most Negative'][quartile] AS sentiment_tier,
    count(*) AS video_count,
    min(sentiment)::DOUBLE AS min_sentiment,
    max(sentiment)::DOUBLE AS max_sentiment,
    round(avg(COLUMNS('^(sentiment|vii|engagement_rate)$'))::DECIMAL(24, 10), 4)::DOUBLE AS 'avg_\1',
    round(avg(views)) AS avg_views,
    round(avg(idr)::DECIMAL(24, 10), 4)::DOUBLE AS avg_idr
FROM (
    SELECT avg_sentiment AS sentiment, vii, engagement_rate, views, idr,
        ntile(4) OVER (ORDER BY sentiment DESC, video_id) AS quartile
    FROM known_videos
    WHERE sentiment IS NOT NULL
)
GROUP BY quartile
