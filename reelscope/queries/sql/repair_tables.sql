WITH judged_channels AS (
    SELECT channel_id, CASE WHEN length(channel_id) > 64 OR length(channel_name) > 255 THEN 'long' END AS fault
    FROM channels
), judged_videos AS (
    SELECT video_id, CASE
        WHEN length(video_id) > 64 OR length(channel_id) > 64 OR length(duration_bucket) > 16 THEN 'long'
        WHEN duration_bucket NOT IN ('Short', 'Medium', 'Long', 'Extended') THEN 'unlisted'
        WHEN channel_id NOT IN (SELECT channel_id FROM judged_channels WHERE fault IS NULL) THEN 'orphan'
    END AS fault
    FROM videos
), sound_videos AS (
    SELECT video_id FROM judged_videos WHERE fault IS NULL
), judged AS (
    SELECT 'channels' AS table_name, [channel_id] AS row_key, fault FROM judged_channels
    UNION ALL SELECT 'videos', [video_id], fault FROM judged_videos
    UNION ALL SELECT 'video_comments', [comment_id], CASE
        WHEN length(comment_id) > 128 OR length(video_id) > 64 OR length(sentiment_label) > 16 THEN 'long'
        WHEN sentiment_label NOT IN ('Positive', 'Neutral', 'Negative') THEN 'unlisted'
        WHEN video_id NOT IN (FROM sound_videos) THEN 'orphan'
    END FROM video_comments
    UNION ALL SELECT 'video_tags', [video_id, tag], CASE
        WHEN length(video_id) > 64 OR length(tag) > 255 THEN 'long'
        WHEN video_id NOT IN (FROM sound_videos) THEN 'orphan'
    END FROM video_tags
)
SELECT table_name,
    count(row_key) AS rows_before,
    count(*) FILTER (fault = 'long') AS too_long_rows,
    count(*) FILTER (fault = 'unlisted') AS off_list_rows,
    count(*) FILTER (fault = 'orphan') AS orphan_rows,
    count(row_key) - count(fault) - count(DISTINCT row_key) FILTER (fault IS NULL) AS duplicate_rows,
    count(DISTINCT row_key) FILTER (fault IS NULL) AS rows_after
FROM (VALUES ('channels'), ('videos'), ('video_comments'), ('video_tags')) AS all_tables (table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
