-- uses: crawled_comments, read_upload_pages
SELECT * FROM crawled_comments SEMI JOIN read_upload_pages USING (crawl_id, video_id)
