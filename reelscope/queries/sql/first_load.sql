-- uses: crawled_channels, staged_videos, staged_comments, staged_tags
SELECT 'channels' AS table_name, count(DISTINCT channel_id) AS row_count FROM crawled_channels
UNION ALL SELECT 'videos', count(DISTINCT video_id) FROM staged_videos
UNION ALL SELECT 'video_comments', count(DISTINCT comment_id)
    FROM staged_comments SEMI JOIN staged_videos USING (video_id)
UNION ALL SELECT 'video_tags', count(DISTINCT (video_id, tag)) FROM staged_tags WHERE length(tag) <= 255
