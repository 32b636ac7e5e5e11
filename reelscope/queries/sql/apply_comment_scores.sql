WITH winners AS (
    SELECT comment_id, scored_at, sentiment_compound AS score,
        CASE WHEN score >= 0.05 THEN 'Positive' WHEN score > -0.05 THEN 'Neutral' WHEN score < 0 THEN 'Negative' END
            AS label
    FROM score_updates
    QUALIFY 1 = row_number() OVER (PARTITION BY comment_id ORDER BY scored_at DESC, score DESC NULLS LAST)
)
SELECT comment_id, video_id,
    if(scored_at IS NULL, sentiment_compound, score)::DOUBLE AS sentiment_compound,
    if(scored_at IS NULL, sentiment_label, label) AS sentiment_label,
    scored_at IS NOT NULL AS was_updated
FROM video_comments
LEFT JOIN winners USING (comment_id)
