-- uses: crawled_comments
WITH incoming AS (
    SELECT * FROM crawled_comments
    QUALIFY 1 = row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC, page_id DESC, place DESC)
)
SELECT comment_id, coalesce(stored.video_id, incoming.video_id) AS video_id, incoming.comment_text,
    incoming.comment_likes, sentiment_compound::DOUBLE AS sentiment_compound, sentiment_label, incoming.published_at,
    if(stored.video_id IS NULL, 'inserted', 'updated') AS outcome
FROM incoming
LEFT JOIN video_comments AS stored USING (comment_id)
UNION ALL
SELECT *, 'kept' FROM video_comments ANTI JOIN incoming USING (comment_id)
