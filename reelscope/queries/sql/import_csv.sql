SELECT * REPLACE (
    nullif(comment_text, '') AS comment_text,
    comment_likes::BIGINT AS comment_likes,
    sentiment_compound::DOUBLE AS sentiment_compound
)
FROM video_comments
