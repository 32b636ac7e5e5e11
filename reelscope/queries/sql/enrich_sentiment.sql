-- uses: score_comments
WITH scores AS (
    SELECT video_id, fresh.sentiment_compound AS new_score,
        coalesce(stored.sentiment_compound, new_score::DECIMAL(6, 4)) AS score
    FROM video_comments AS stored
    LEFT JOIN score_comments AS fresh USING (comment_id)
)
SELECT video_id,
    coalesce(round(avg(score)::DECIMAL(24, 11), 4), any_value(avg_sentiment))::DOUBLE AS avg_sentiment,
    count(score) AS scored_comments,
    count(new_score) AS newly_scored
FROM videos
LEFT JOIN scores USING (video_id)
GROUP BY video_id
