-- uses: crawled_comments
SELECT crawl_id, video_id, comment_rank, comment_id, comment_text, comment_likes, published_at, fetched_at
FROM crawled_comments
