SELECT tag, count(*) AS video_count, count(DISTINCT channel_id) AS channel_count,
    sum(views)::BIGINT AS total_views,
    round(avg(COLUMNS('^(engagement_rate|vii)$'))::DECIMAL(24, 10), 4)::DOUBLE AS 'avg_\1',
    coalesce(sum(labelled), 0)::BIGINT AS labelled_comments,
    coalesce(sum(positives) / nullif(labelled_comments, 0), 0) AS sentiment_ratio
FROM video_tags
JOIN videos USING (video_id)
LEFT JOIN (
    SELECT video_id, count(sentiment_label) AS labelled, count(*) FILTER (sentiment_label = 'Positive') AS positives
    FROM video_comments
    GROUP BY video_id
) USING (video_id)
GROUP BY tag
