SELECT comment_id, comment_text FROM video_comments WHERE length(comment_text) > 0 AND sentiment_compound IS NULL
