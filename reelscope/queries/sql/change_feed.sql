-- uses: ingested_channels, ingested_videos, ingested_comments, ingested_tags, text_scores
WITH gone_channels AS (
    SELECT channel_id FROM ingested_channels
    WHERE channel_id IN (SELECT target_id FROM removal_requests WHERE target_type = 'channel')
), gone_videos AS (
    SELECT video_id FROM ingested_videos
    WHERE channel_id IN (FROM gone_channels)
        OR video_id IN (SELECT target_id FROM removal_requests WHERE target_type = 'video')
), new_comments AS (
    SELECT c.* REPLACE (
        coalesce(sentiment_compound, score) AS sentiment_compound, coalesce(label, sentiment_label) AS sentiment_label
    )
    FROM ingested_comments AS c
    ANTI JOIN gone_videos USING (video_id)
    LEFT JOIN text_scores AS s ON s.comment_text = if(sentiment_compound IS NULL, c.comment_text, NULL)
), new_videos AS (
    SELECT v.* REPLACE (coalesce(mean_score, avg_sentiment) AS avg_sentiment)
    FROM ingested_videos AS v
    ANTI JOIN gone_videos USING (video_id)
    LEFT JOIN (
        SELECT video_id, round(avg(sentiment_compound)::DECIMAL(24, 11), 4) AS mean_score FROM new_comments GROUP BY ALL
    ) USING (video_id)
), pairs (table_name, old_id, new_id, tag, differing) AS (
    SELECT 'channels', o.channel_id, n.channel_id, '', concat_ws(',',
        if(o.channel_name IS DISTINCT FROM n.channel_name, 'channel_name', NULL),
        if(o.subscribers IS DISTINCT FROM n.subscribers, 'subscribers', NULL),
        if(o.total_views IS DISTINCT FROM n.total_views, 'total_views', NULL),
        if(o.video_count IS DISTINCT FROM n.video_count, 'video_count', NULL),
        if(o.updated_at IS DISTINCT FROM n.updated_at, 'updated_at', NULL))
    FROM channels AS o
    FULL JOIN (FROM ingested_channels ANTI JOIN gone_channels USING (channel_id)) AS n USING (channel_id)
    UNION ALL
    SELECT 'videos', o.video_id, n.video_id, '', concat_ws(',',
        if(o.channel_id IS DISTINCT FROM n.channel_id, 'channel_id', NULL),
        if(o.title IS DISTINCT FROM n.title, 'title', NULL),
        if(o.published_at IS DISTINCT FROM n.published_at, 'published_at', NULL),
        if(o.duration_seconds IS DISTINCT FROM n.duration_seconds, 'duration_seconds', NULL),
        if(o.duration_bucket IS DISTINCT FROM n.duration_bucket, 'duration_bucket', NULL),
        if(o.views IS DISTINCT FROM n.views, 'views', NULL),
        if(o.likes IS DISTINCT FROM n.likes, 'likes', NULL),
        if(o.comments_count IS DISTINCT FROM n.comments_count, 'comments_count', NULL),
        if(o.engagement_rate IS DISTINCT FROM n.engagement_rate, 'engagement_rate', NULL),
        if(o.idr IS DISTINCT FROM n.idr, 'idr', NULL),
        if(o.vii IS DISTINCT FROM n.vii, 'vii', NULL),
        if(o.vvi IS DISTINCT FROM n.vvi, 'vvi', NULL),
        if(o.avg_sentiment IS DISTINCT FROM n.avg_sentiment, 'avg_sentiment', NULL))
    FROM videos AS o FULL JOIN new_videos AS n USING (video_id)
    UNION ALL
    SELECT 'video_comments', o.comment_id, n.comment_id, '', concat_ws(',',
        if(o.video_id IS DISTINCT FROM n.video_id, 'video_id', NULL),
        if(o.comment_text IS DISTINCT FROM n.comment_text, 'comment_text', NULL),
        if(o.comment_likes IS DISTINCT FROM n.comment_likes, 'comment_likes', NULL),
        if(o.sentiment_compound IS DISTINCT FROM n.sentiment_compound, 'sentiment_compound', NULL),
        if(o.sentiment_label IS DISTINCT FROM n.sentiment_label, 'sentiment_label', NULL),
        if(o.published_at IS DISTINCT FROM n.published_at, 'published_at', NULL))
    FROM video_comments AS o FULL JOIN new_comments AS n USING (comment_id)
    UNION ALL
    SELECT DISTINCT 'video_tags', o.video_id, n.video_id, tag, ''
    FROM video_tags AS o
    FULL JOIN (FROM ingested_tags ANTI JOIN gone_videos USING (video_id)) AS n USING (video_id, tag)
)
SELECT table_name, coalesce(old_id, new_id) AS row_id, tag,
    CASE WHEN old_id IS NULL THEN 'insert' WHEN new_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    if(change_type = 'update', differing, NULL) AS changed_columns
FROM pairs
WHERE old_id IS NULL OR new_id IS NULL OR differing <> ''
