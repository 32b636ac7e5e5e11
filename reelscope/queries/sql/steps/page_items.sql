-- uses: landed_pages
-- The items of the pages without error. `is_latest` marks the last answer to a request for a numbered page.
SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS place
FROM (
    SELECT * EXCLUDE (body, answer),
        json_extract(answer, '$.items[*]') AS items,
        1 = row_number() OVER (
            PARTITION BY source, crawl_id, playlist_id, video_id, page_no ORDER BY fetched_at DESC, page_id DESC
        ) AS is_latest
    FROM landed_pages
    WHERE answer IS NOT NULL AND (answer ->> '$.error') IS NULL
)
