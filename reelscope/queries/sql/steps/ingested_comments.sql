-- uses: staged_comments, validate_crawls
SELECT comment_id,
    coalesce(stored.video_id, incoming.video_id) AS video_id,
    coalesce(incoming.comment_text, stored.comment_text) AS comment_text,
    coalesce(incoming.comment_likes, stored.comment_likes) AS comment_likes,
    coalesce(incoming.published_at, stored.published_at) AS published_at,
    stored.sentiment_compound,
    stored.sentiment_label
FROM video_comments AS stored
FULL JOIN (
    SELECT * FROM staged_comments JOIN validate_crawls USING (crawl_id) WHERE accepted
    QUALIFY 1 = row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC, page_id DESC, place DESC)
) AS incoming USING (comment_id)
