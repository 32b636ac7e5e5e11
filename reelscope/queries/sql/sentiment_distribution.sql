SELECT sentiment_label, count(*) AS comment_count,
    round((100 * comment_count / (SELECT count(sentiment_label) FROM video_comments))::DECIMAL(24, 11), 2)::DOUBLE
        AS pct
FROM video_comments
GROUP BY sentiment_label
HAVING sentiment_label IS NOT NULL
