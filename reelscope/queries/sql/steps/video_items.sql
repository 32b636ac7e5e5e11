-- uses: page_items
SELECT crawl_id, channel_id, fetched_at, page_id, place,
    item ->> '$.id' AS id,
    item ->> '$.snippet.title' AS title,
    regexp_extract(item ->> '$.snippet.publishedAt', '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z$')
        AS written_at,
    try_cast(written_at AS TIMESTAMPTZ) AS published_at,
    coalesce(item ->> '$.contentDetails.duration', 'PT0S') AS duration,
    json_extract_string(item, '$.snippet.tags[*]') AS tags,
    coalesce(item ->> '$.statistics.viewCount', '0').regexp_extract('^[0-9]+$') AS view_digits,
    coalesce(item ->> '$.statistics.likeCount', '0').regexp_extract('^[0-9]+$') AS like_digits,
    coalesce(item ->> '$.statistics.commentCount', '0').regexp_extract('^[0-9]+$') AS comment_digits,
    try_cast(view_digits AS BIGINT) AS views,
    try_cast(like_digits AS BIGINT) AS likes,
    try_cast(comment_digits AS INTEGER)::BIGINT AS comments_count,
    (length(id) <= 64 AND title IS NOT NULL AND published_at IS NOT NULL
        AND views >= 0 AND likes >= 0 AND comments_count >= 0) IS TRUE AS is_good
FROM page_items
WHERE source = 'video'
