-- uses: apply_comment_scores
SELECT video_id,
    count(sentiment_compound) AS scored_comments,
    coalesce(round(avg(sentiment_compound)::DECIMAL(24, 11), 4), any_value(avg_sentiment))::DOUBLE AS avg_sentiment
FROM videos
LEFT JOIN apply_comment_scores USING (video_id)
GROUP BY video_id
