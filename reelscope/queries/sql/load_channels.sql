-- uses: crawled_channels
WITH incoming AS (
    SELECT channel_id, channel_name, subscribers, total_views, video_count::BIGINT AS video_count,
        fetched_at AS updated_at
    FROM crawled_channels
    QUALIFY 1 = row_number() OVER (PARTITION BY channel_id ORDER BY fetched_at DESC, page_id DESC, place DESC)
)
SELECT *, if(channel_id IN (SELECT channel_id FROM channels), 'updated', 'inserted') AS outcome FROM incoming
UNION ALL
SELECT *, 'kept' FROM channels ANTI JOIN incoming USING (channel_id)
