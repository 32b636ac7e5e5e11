-- uses: staged_videos, staged_comments, staged_tags, crawled_channels
SELECT crawl_id, video_id, channel_id, channel_name, title, duration_bucket, views,
    engagement_rate::DOUBLE AS engagement_rate, vvi::DOUBLE AS vvi,
    (SELECT count(DISTINCT comment_id) FROM staged_comments AS c
        WHERE c.crawl_id = v.crawl_id AND c.video_id = v.video_id) AS comment_rows,
    (SELECT count(*) FROM staged_tags AS t WHERE t.crawl_id = v.crawl_id AND t.video_id = v.video_id) AS tag_rows
FROM staged_videos AS v
JOIN crawled_channels USING (crawl_id, channel_id)
