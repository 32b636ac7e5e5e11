-- uses: staged_videos, validate_crawls
SELECT video_id,
    coalesce(stored.channel_id, incoming.channel_id) AS channel_id,
    coalesce(incoming.title, stored.title) AS title,
    coalesce(incoming.published_at, stored.published_at) AS published_at,
    coalesce(incoming.duration_seconds, stored.duration_seconds) AS duration_seconds,
    coalesce(incoming.duration_bucket, stored.duration_bucket) AS duration_bucket,
    coalesce(incoming.views, stored.views) AS views,
    coalesce(incoming.likes, stored.likes) AS likes,
    coalesce(incoming.comments_count, stored.comments_count) AS comments_count,
    coalesce(incoming.engagement_rate, stored.engagement_rate) AS engagement_rate,
    coalesce(incoming.idr, stored.idr) AS idr,
    coalesce(incoming.vii, stored.vii) AS vii,
    coalesce(incoming.vvi, stored.vvi) AS vvi,
    stored.avg_sentiment
FROM videos AS stored
FULL JOIN (
    SELECT * FROM staged_videos JOIN validate_crawls USING (crawl_id) WHERE accepted
    QUALIFY 1 = row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, page_id DESC, place DESC)
) AS incoming USING (video_id)
