-- uses: crawled_videos
SELECT crawl_id, video_id, channel_id, title, published_at, duration, views, likes, comments_count,
    coalesce(len(tags), 0) AS tag_count, fetched_at
FROM crawled_videos
