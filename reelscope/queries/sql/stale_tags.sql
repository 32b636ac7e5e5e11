-- uses: crawled_videos, normalize_tags
SELECT DISTINCT video_id, tag, fetched_at AS checked_at
FROM video_tags
JOIN (
    SELECT * FROM crawled_videos
    QUALIFY 1 = row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, page_id DESC, place DESC)
) USING (video_id)
ANTI JOIN normalize_tags USING (crawl_id, video_id, tag)
