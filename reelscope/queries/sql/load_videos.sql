-- uses: measured_videos
WITH incoming AS (
    SELECT * FROM measured_videos WHERE fits
    QUALIFY 1 = row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, page_id DESC, place DESC)
)
SELECT video_id, coalesce(stored_channel, channel_id) AS channel_id, title, published_at, duration_seconds,
    duration_bucket, views, likes, comments_count,
    COLUMNS(['engagement_rate', 'idr', 'vii', 'vvi', 'avg_sentiment'])::DOUBLE,
    if(stored_channel IS NULL, 'inserted', 'updated') AS outcome
FROM incoming
LEFT JOIN (SELECT video_id, channel_id AS stored_channel, avg_sentiment FROM videos) USING (video_id)
UNION ALL
SELECT *, 'kept' FROM videos ANTI JOIN incoming USING (video_id)
