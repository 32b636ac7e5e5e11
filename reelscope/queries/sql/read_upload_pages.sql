-- uses: page_items, crawled_channels
SELECT crawl_id, channel_id, upload_rank, listed AS video_id
FROM (
    SELECT crawl_id, playlist_id,
        item ->> '$.contentDetails.videoId' AS listed,
        row_number() OVER (PARTITION BY crawl_id, playlist_id ORDER BY page_no, place)::INTEGER AS upload_rank
    FROM page_items
    WHERE source = 'upload' AND is_latest
)
JOIN crawled_channels USING (crawl_id, playlist_id)
WHERE upload_rank <= 100 AND listed IS NOT NULL
