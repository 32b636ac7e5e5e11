-- uses: crawled_channels, validate_crawls
SELECT channel_id,
    coalesce(incoming.channel_name, stored.channel_name) AS channel_name,
    coalesce(incoming.subscribers, stored.subscribers) AS subscribers,
    coalesce(incoming.total_views, stored.total_views) AS total_views,
    coalesce(incoming.video_count, stored.video_count) AS video_count,
    coalesce(incoming.fetched_at, stored.updated_at) AS updated_at
FROM channels AS stored
FULL JOIN (
    SELECT * FROM crawled_channels JOIN validate_crawls USING (crawl_id) WHERE accepted
    QUALIFY 1 = row_number() OVER (PARTITION BY channel_id ORDER BY fetched_at DESC, page_id DESC, place DESC)
) AS incoming USING (channel_id)
