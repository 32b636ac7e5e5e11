SELECT count(*) AS total_videos, count(avg_sentiment) AS rated_videos,
    round((100 * rated_videos / nullif(total_videos, 0))::DECIMAL(24, 11), 2)::DOUBLE AS coverage_pct
FROM videos
