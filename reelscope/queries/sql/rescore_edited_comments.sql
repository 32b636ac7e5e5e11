-- uses: load_comments, text_scores
SELECT comment_id, stored.video_id,
    stored.sentiment_compound::DOUBLE AS old_score,
    stored.sentiment_label AS old_label,
    score::DOUBLE AS new_score,
    label AS new_label,
    old_label IS DISTINCT FROM new_label AS label_changed
FROM load_comments AS loaded
LEFT JOIN text_scores USING (comment_text)
JOIN video_comments AS stored USING (comment_id)
WHERE stored.sentiment_compound IS NOT NULL AND coalesce(stored.comment_text, '') <> loaded.comment_text
