-- uses: measured_videos, read_upload_pages
SELECT * FROM measured_videos SEMI JOIN read_upload_pages USING (crawl_id, channel_id, video_id) WHERE fits
