-- uses: page_items
-- `comment_rank` is null on a page that a later answer has superseded.
SELECT crawl_id, video_id, fetched_at, page_id, place,
    CASE WHEN is_latest THEN
        row_number() OVER (PARTITION BY crawl_id, video_id, is_latest ORDER BY page_no, place)::INTEGER
    END AS comment_rank,
    item ->> '$.id' AS comment_id,
    item -> '$.snippet.topLevelComment.snippet' AS fields,
    coalesce(fields ->> '$.textOriginal', '') AS comment_text,
    try_cast(coalesce(fields ->> '$.likeCount', '0').regexp_extract('^[0-9]+$') AS INTEGER)::BIGINT AS comment_likes,
    regexp_extract(fields ->> '$.publishedAt', '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z$') AS written_at,
    try_cast(written_at AS TIMESTAMPTZ) AS published_at,
    (length(comment_id) <= 128 AND published_at IS NOT NULL AND comment_likes >= 0) IS TRUE AS is_good
FROM page_items
WHERE source = 'comment'
