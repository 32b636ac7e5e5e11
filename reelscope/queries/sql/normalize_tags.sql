-- uses: crawled_videos, item_tags
SELECT crawl_id, video_id, tag FROM crawled_videos JOIN item_tags USING (page_id, place, video_id)
