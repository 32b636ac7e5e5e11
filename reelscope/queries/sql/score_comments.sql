-- uses: unscored_comments, text_scores
SELECT comment_id, score::DOUBLE AS sentiment_compound, label AS sentiment_label
FROM unscored_comments
JOIN text_scores USING (comment_text)
