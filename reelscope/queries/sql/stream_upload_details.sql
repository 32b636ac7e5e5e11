-- uses: page_items
SELECT DISTINCT detail.item ->> '$.id' AS video_id, listing.page_id AS upload_page_id, detail.page_id AS video_page_id,
    listing.crawl_id, listing.playlist_id, detail.channel_id
FROM page_items AS listing
JOIN page_items AS detail
    ON listing.crawl_id = detail.crawl_id AND (listing.item ->> '$.contentDetails.videoId') = (detail.item ->> '$.id')
WHERE listing.source = 'upload' AND detail.source = 'video'
    AND epoch_us(detail.fetched_at) - epoch_us(listing.fetched_at) BETWEEN 0 AND 3600000000
