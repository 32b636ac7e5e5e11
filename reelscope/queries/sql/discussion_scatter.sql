-- uses: known_videos
SELECT video_id, title, channel_name, views, log10(if(views > 0, views, NULL)) AS log_views,
    v.idr::DOUBLE AS idr, v.idr > 10 AS above_baseline, COLUMNS(['engagement_rate', 'vii', 'avg_sentiment'])::DOUBLE
FROM known_videos AS v
