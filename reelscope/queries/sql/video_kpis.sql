-- uses: measured_videos
SELECT crawl_id, video_id, days_since, COLUMNS(['engagement_rate', 'idr', 'vii', 'vvi'])::DOUBLE
FROM measured_videos
WHERE fits
