-- uses: channel_items
SELECT * RENAME (id AS channel_id, title AS channel_name, uploads AS playlist_id)
FROM channel_items
WHERE is_good
QUALIFY 1 = row_number() OVER (PARTITION BY crawl_id, id ORDER BY fetched_at DESC, page_id DESC, place DESC)
