-- uses: video_items
SELECT * RENAME (id AS video_id)
FROM video_items
WHERE is_good
QUALIFY 1 = row_number() OVER (PARTITION BY crawl_id, id ORDER BY fetched_at DESC, page_id DESC, place DESC)
