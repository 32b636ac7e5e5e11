WITH gone_channels AS (
    SELECT channel_id FROM channels
    WHERE channel_id IN (SELECT target_id FROM removal_requests WHERE target_type = 'channel')
), gone_videos AS (
    SELECT video_id FROM videos
    WHERE channel_id IN (FROM gone_channels)
        OR video_id IN (SELECT target_id FROM removal_requests WHERE target_type = 'video')
), counts AS (
    SELECT 'channels' AS table_name, count(*) AS rows_before,
        count(*) FILTER (channel_id IN (FROM gone_channels)) AS rows_deleted
    FROM channels
    UNION ALL SELECT 'videos', count(*), count(*) FILTER (video_id IN (FROM gone_videos)) FROM videos
    UNION ALL SELECT 'video_comments', count(*), count(*) FILTER (video_id IN (FROM gone_videos)) FROM video_comments
    UNION ALL SELECT 'video_tags', count(*), count(*) FILTER (video_id IN (FROM gone_videos)) FROM video_tags
)
SELECT *, rows_before - rows_deleted AS rows_after FROM counts
