SELECT 'channels' AS export_name,
    'channel_id,channel_name,subscribers,total_views,video_count,updated_at' AS header_line,
    count(*) AS row_count, coalesce(sum(length(channel_name)), 0)::BIGINT AS text_chars
FROM channels
UNION ALL
SELECT 'videos',
    'video_id,channel_id,title,published_at,duration_seconds,duration_bucket,views,likes,comments_count,'
        || 'engagement_rate,idr,vii,vvi,avg_sentiment,channel_name',
    count(*), coalesce(sum(length(title)), 0)::BIGINT
FROM videos SEMI JOIN channels USING (channel_id)
UNION ALL
SELECT 'comments', 'comment_id,video_id,comment_text,comment_likes,sentiment_compound,sentiment_label,published_at',
    count(*), coalesce(sum(length(comment_text)), 0)::BIGINT
FROM video_comments
UNION ALL
SELECT 'video_tags', 'video_id,tag', count(*), coalesce(sum(length(tag)), 0)::BIGINT FROM video_tags
