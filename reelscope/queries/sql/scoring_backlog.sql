SELECT video_id,
    count(*) FILTER (pending) AS pending_comments,
    (sum(length(comment_text)) FILTER (pending))::BIGINT AS pending_chars,
    min(published_at) FILTER (pending) AS oldest_pending,
    count(sentiment_compound) AS scored_comments
FROM (SELECT *, sentiment_compound IS NULL AND comment_text <> '' AS pending FROM video_comments)
GROUP BY video_id
HAVING pending_comments > 0
