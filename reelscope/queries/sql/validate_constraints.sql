WITH findings AS (
    SELECT 'channels' AS table_name, count(*) AS row_count,
        count(*) - count(DISTINCT [channel_id]) AS duplicate_key,
        count(*) FILTER (channel_id IS NULL OR channel_name IS NULL) AS missing_value,
        0::BIGINT AS orphan,
        0::BIGINT AS off_list,
        count(*) FILTER (length(channel_id) > 64 OR length(channel_name) > 255) AS too_long
    FROM channels
    UNION ALL
    SELECT 'videos', count(*), count(*) - count(DISTINCT [video_id]),
        count(*) FILTER (video_id IS NULL OR channel_id IS NULL OR title IS NULL OR published_at IS NULL),
        (SELECT count(*) FROM videos ANTI JOIN channels USING (channel_id)),
        count(*) FILTER (duration_bucket NOT IN ('Short', 'Medium', 'Long', 'Extended')),
        count(*) FILTER (length(video_id) > 64 OR length(channel_id) > 64 OR length(duration_bucket) > 16)
    FROM videos
    UNION ALL
    SELECT 'video_comments', count(*), count(*) - count(DISTINCT [comment_id]),
        count(*) FILTER (comment_id IS NULL OR video_id IS NULL),
        (SELECT count(*) FROM video_comments ANTI JOIN videos USING (video_id)),
        count(*) FILTER (sentiment_label NOT IN ('Positive', 'Neutral', 'Negative')),
        count(*) FILTER (length(comment_id) > 128 OR length(video_id) > 64 OR length(sentiment_label) > 16)
    FROM video_comments
    UNION ALL
    SELECT 'video_tags', count(*), count(*) - count(DISTINCT [video_id, tag]),
        count(*) FILTER (video_id IS NULL OR tag IS NULL),
        (SELECT count(*) FROM video_tags ANTI JOIN videos USING (video_id)),
        0,
        count(*) FILTER (length(video_id) > 64 OR length(tag) > 255)
    FROM video_tags
)
SELECT table_name, rule_name, violations, row_count
FROM findings UNPIVOT (violations FOR rule_name IN (duplicate_key, missing_value, orphan, off_list, too_long))
