-- uses: read_upload_pages, landed_pages, crawled_comments
SELECT crawl_id, video_id,
    CASE
        WHEN page_id IS NULL THEN 'missing'
        WHEN answer IS NULL THEN 'unreadable'
        WHEN (answer ->> '$.error.code') = '403' AND (answer ->> '$.error.errors[0].reason') = 'commentsDisabled'
            THEN 'disabled'
        WHEN (answer ->> '$.error') IS NOT NULL THEN 'failed'
        WHEN (answer ->> '$.nextPageToken') <> '' THEN 'more'
        ELSE 'complete'
    END AS outcome,
    (SELECT count(DISTINCT comment_id) FROM crawled_comments AS c
        WHERE c.crawl_id = listed.crawl_id AND c.video_id = listed.video_id) AS comment_rows
FROM (SELECT DISTINCT crawl_id, video_id FROM read_upload_pages) AS listed
LEFT JOIN (
    SELECT * FROM landed_pages WHERE source = 'comment'
    QUALIFY 1 = row_number() OVER (PARTITION BY crawl_id, video_id ORDER BY page_no DESC, fetched_at DESC, page_id DESC)
) USING (crawl_id, video_id)
