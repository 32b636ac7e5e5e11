-- uses: load_channels, load_videos, load_comments, load_tags
WITH outcomes AS (
    SELECT 'channels' AS table_name, outcome FROM load_channels
    UNION ALL SELECT 'videos', outcome FROM load_videos
    UNION ALL SELECT 'video_comments', outcome FROM load_comments
    UNION ALL SELECT 'video_tags', outcome FROM load_tags WHERE outcome = 'inserted'
    UNION ALL SELECT 'video_tags', if(again, 'updated', 'kept') FROM video_tags
        LEFT JOIN (SELECT DISTINCT video_id, tag, length(tag) <= 255 AS again FROM normalize_tags) USING (video_id, tag)
), changes AS (
    SELECT 'channels' AS table_name, count(*) AS changed_rows FROM (
        SELECT * EXCLUDE (updated_at) FROM channels EXCEPT SELECT * EXCLUDE (updated_at, outcome) FROM load_channels)
    UNION ALL SELECT 'videos', count(*) FROM (FROM videos EXCEPT SELECT * EXCLUDE (outcome) FROM load_videos)
    UNION ALL SELECT 'video_comments', count(*) FROM (
        FROM video_comments EXCEPT SELECT * EXCLUDE (outcome) FROM load_comments)
    UNION ALL SELECT 'video_tags', 0
)
SELECT table_name,
    count(*) FILTER (outcome = 'inserted') AS inserted_rows,
    changed_rows,
    count(*) FILTER (outcome = 'updated') - changed_rows AS same_rows,
    count(*) FILTER (outcome = 'kept') AS untouched_rows
FROM changes
LEFT JOIN outcomes USING (table_name)
GROUP BY table_name, changed_rows
