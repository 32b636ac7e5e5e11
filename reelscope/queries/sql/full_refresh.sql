-- uses: ingested_channels, ingested_videos, ingested_comments, ingested_tags, text_scores
WITH per_video AS (
    SELECT video_id,
        count(*) AS comments,
        count(*) FILTER (coalesce(label, sentiment_label) = 'Positive') AS positives,
        round(avg(coalesce(sentiment_compound, score))::DECIMAL(24, 11), 4) AS mean_score
    FROM ingested_comments AS c
    LEFT JOIN text_scores AS s ON s.comment_text = if(sentiment_compound IS NULL, c.comment_text, NULL)
    GROUP BY video_id
)
SELECT channel_id, channel_name,
    count(video_id) AS total_videos,
    sum(views)::BIGINT AS total_views,
    round(avg(engagement_rate)::DECIMAL(24, 10), 2)::DOUBLE AS avg_engagement_rate,
    round(avg(coalesce(mean_score, v.avg_sentiment))::DECIMAL(24, 11), 4)::DOUBLE AS avg_sentiment,
    coalesce(sum(comments), 0)::BIGINT AS comment_rows,
    coalesce(sum(positives), 0)::BIGINT AS positive_comments,
    coalesce(sum(tags), 0)::BIGINT AS tag_rows
FROM ingested_channels
LEFT JOIN ingested_videos AS v USING (channel_id)
LEFT JOIN per_video USING (video_id)
LEFT JOIN (SELECT video_id, count(*) AS tags FROM ingested_tags GROUP BY video_id) USING (video_id)
GROUP BY channel_id, channel_name
