-- uses: crawled_videos
SELECT video_id, crawl_id, fetched_at,
    lag(fetched_at) OVER crawls AS previous_at,
    views,
    views - lag(views) OVER crawls AS views_gained,
    likes - lag(likes) OVER crawls AS likes_gained,
    comments_count - lag(comments_count) OVER crawls AS comments_gained,
    views_gained / (nullif(epoch_us(fetched_at) - epoch_us(previous_at), 0) / 86400e6) AS views_per_day
FROM crawled_videos
WINDOW crawls AS (PARTITION BY video_id ORDER BY fetched_at, crawl_id)
QUALIFY previous_at IS NOT NULL
