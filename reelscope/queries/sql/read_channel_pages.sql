-- uses: crawled_channels
SELECT crawl_id, channel_id, channel_name, subscribers, total_views, video_count::BIGINT AS video_count,
    playlist_id, fetched_at
FROM crawled_channels
