-- uses: known_videos
SELECT video_id, channel_name, title, published_date, duration_bucket, views,
    COLUMNS(['engagement_rate', 'vvi'])::DOUBLE,
    avg_sentiment::DOUBLE AS sentiment,
    rank() OVER (channel ORDER BY engagement_rate DESC NULLS FIRST) AS er_rank,
    rank() OVER (channel ORDER BY vvi DESC NULLS FIRST) AS vvi_rank,
    ['Top Performer', 'Above Average', 'Below Average', 'Underperformer'][
        ntile(4) OVER (channel ORDER BY engagement_rate DESC NULLS FIRST, video_id)
    ] AS performance_tier
FROM known_videos
WINDOW channel AS (PARTITION BY channel_id)
