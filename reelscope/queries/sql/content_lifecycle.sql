-- uses: known_videos, channel_baseline
SELECT video_id, channel_name, title, published_date,
    (DATE '2024-07-01' - published_date)::INTEGER AS days_old,
    duration_bucket, views,
    v.vvi::DOUBLE AS vvi,
    usual::DOUBLE AS channel_avg_vvi,
    (v.vvi - usual)::DOUBLE AS vvi_vs_baseline,
    if(spread > 0, round(((v.vvi - usual) / spread)::DECIMAL(24, 12), 2), 0)::DOUBLE AS vvi_zscore,
    avg_sentiment::DOUBLE AS avg_sentiment,
    if(days_old < 30,
        if(2 * v.vvi > 3 * usual, 'Viral Spike', 'Recent Upload'),
        if(v.vvi >= usual, 'Evergreen', if(2 * v.vvi < usual, 'Decaying', 'Stable'))) AS content_lifecycle
FROM known_videos AS v
JOIN (
    SELECT channel_id, channel_avg_vvi::DECIMAL(12, 2) AS usual, channel_stddev_vvi::DECIMAL(12, 2) AS spread
    FROM channel_baseline
) USING (channel_id)
