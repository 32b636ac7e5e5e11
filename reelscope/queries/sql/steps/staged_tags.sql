-- uses: normalize_tags, staged_videos
SELECT * FROM normalize_tags SEMI JOIN staged_videos USING (crawl_id, video_id)
