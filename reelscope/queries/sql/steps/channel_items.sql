-- uses: page_items
SELECT crawl_id, fetched_at, page_id, place,
    item ->> '$.id' AS id,
    item ->> '$.snippet.title' AS title,
    item ->> '$.contentDetails.relatedPlaylists.uploads' AS uploads,
    coalesce(item ->> '$.statistics.subscriberCount', '0').regexp_extract('^[0-9]+$') AS subscriber_digits,
    coalesce(item ->> '$.statistics.viewCount', '0').regexp_extract('^[0-9]+$') AS view_digits,
    coalesce(item ->> '$.statistics.videoCount', '0').regexp_extract('^[0-9]+$') AS video_digits,
    try_cast(subscriber_digits AS BIGINT) AS subscribers,
    try_cast(view_digits AS BIGINT) AS total_views,
    try_cast(video_digits AS INTEGER) AS video_count,
    (length(id) <= 64 AND length(title) <= 255 AND subscribers >= 0 AND total_views >= 0 AND video_count >= 0)
        IS TRUE AS is_good
FROM page_items
WHERE source = 'channel'
