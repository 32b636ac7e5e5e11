SELECT 'channels' AS table_name, count(*) AS row_count FROM channels
UNION ALL SELECT 'videos', count(*) FROM videos
UNION ALL SELECT 'video_comments', count(*) FROM video_comments
UNION ALL SELECT 'video_tags', count(*) FROM video_tags
