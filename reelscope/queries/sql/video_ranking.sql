-- uses: known_videos
SELECT video_id, channel_name, left(title, 40) AS short_title, views,
    engagement_rate::DOUBLE AS engagement_rate, v.vvi::DOUBLE AS vvi, idr::DOUBLE AS idr,
    avg_sentiment::DOUBLE AS avg_sentiment, duration_bucket, published_at,
    coalesce(v.vvi * count(v.vvi) OVER channel > sum(v.vvi) OVER channel, false) AS above_channel_vvi
FROM known_videos AS v
WINDOW channel AS (PARTITION BY channel_id)
