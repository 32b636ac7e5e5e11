-- uses: ingested_channels, ingested_videos, ingested_comments, ingested_tags
SELECT video_id, channel_id, channel_name, title, duration_bucket, views,
    COLUMNS(['engagement_rate', 'vvi', 'avg_sentiment'])::DOUBLE,
    (SELECT count(*) FROM ingested_comments AS c WHERE c.video_id = v.video_id) AS comment_rows,
    (SELECT count(*) FROM ingested_tags AS t WHERE t.video_id = v.video_id) AS tag_rows
FROM ingested_videos AS v
LEFT JOIN ingested_channels USING (channel_id)
