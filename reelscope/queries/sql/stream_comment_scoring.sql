-- uses: comment_items, text_scores
SELECT comment_id, video_id, fetched_at, score::DOUBLE AS sentiment_compound, label AS sentiment_label
FROM comment_items
LEFT JOIN text_scores USING (comment_text)
WHERE is_good
QUALIFY 1 = row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC, page_id DESC, place DESC)
