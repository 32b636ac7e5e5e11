-- uses: staged_tags, validate_crawls
SELECT video_id, tag FROM video_tags
UNION
SELECT video_id, tag FROM staged_tags JOIN validate_crawls USING (crawl_id) WHERE accepted
