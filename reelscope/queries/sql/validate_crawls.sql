-- uses: landed_pages, channel_items, video_items, comment_items, staged_videos, staged_comments, staged_tags
WITH faults AS (
    SELECT crawl_id, if(answer IS NULL, 'unreadable', NULL) AS fault FROM landed_pages
    UNION ALL SELECT crawl_id, 'bad' FROM channel_items WHERE NOT is_good
    UNION ALL SELECT crawl_id, 'bad' FROM video_items WHERE NOT is_good
    UNION ALL SELECT crawl_id, 'bad' FROM comment_items
        WHERE NOT is_good AND comment_id IS NOT NULL AND comment_rank <= 200
    UNION ALL SELECT crawl_id, 'overflow' FROM measured_videos WHERE NOT fits
    UNION ALL SELECT crawl_id, 'long' FROM staged_tags WHERE length(tag) > 255
    UNION ALL SELECT crawl_id, 'orphan' FROM staged_comments
        ANTI JOIN videos USING (video_id)
        ANTI JOIN staged_videos USING (crawl_id, video_id)
        GROUP BY crawl_id, comment_id
)
SELECT crawl_id,
    count(*) FILTER (fault = 'unreadable') AS unreadable_pages,
    count(*) FILTER (fault = 'bad') AS bad_items,
    count(*) FILTER (fault = 'overflow') AS overflows,
    count(*) FILTER (fault = 'long') AS long_tags,
    count(*) FILTER (fault = 'orphan') AS orphan_comments,
    count(fault) = 0 AS accepted
FROM faults
GROUP BY crawl_id
