WITH per_video AS (
    SELECT video_id, count(*) AS comments, count(sentiment_label) AS labelled,
        count(*) FILTER (sentiment_label = 'Positive') AS positives
    FROM video_comments
    GROUP BY video_id
)
SELECT channel_id, channel_name,
    count(video_id) AS total_videos,
    sum(views)::BIGINT AS total_views,
    round(avg(engagement_rate)::DECIMAL(24, 10), 2)::DOUBLE AS avg_engagement_rate,
    round(avg(vvi)::DECIMAL(24, 7), 2)::DOUBLE AS avg_vvi,
    round(avg(avg_sentiment)::DECIMAL(24, 11), 4)::DOUBLE AS avg_sentiment,
    first(video_id ORDER BY engagement_rate DESC, video_id) FILTER (engagement_rate IS NOT NULL) AS best_video_id,
    coalesce(sum(comments), 0)::BIGINT AS comment_rows,
    coalesce(sum(positives) / nullif(sum(labelled), 0), 0) AS sentiment_ratio,
    (SELECT count(DISTINCT tag) FROM videos AS v JOIN video_tags USING (video_id) WHERE v.channel_id = c.channel_id)
        AS distinct_tags
FROM channels AS c
LEFT JOIN videos USING (channel_id)
LEFT JOIN per_video USING (video_id)
GROUP BY c.channel_id, channel_name
