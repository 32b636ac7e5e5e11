-- uses: known_videos
SELECT video_id, title, channel_name, avg_sentiment::DOUBLE AS sentiment
FROM known_videos
WHERE sentiment IS NOT NULL
ORDER BY sentiment DESC, video_id
LIMIT 5
