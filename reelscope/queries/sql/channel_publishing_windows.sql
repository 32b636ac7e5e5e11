-- uses: known_videos
SELECT *, rank() OVER best_first AS slot_rank,
    if(percent_rank() OVER best_first <= 0.2, 'Peak Window', 'Standard') AS window_type
FROM (
    SELECT channel_id, day_of_week, hour_of_day, count(*) AS videos_uploaded,
        round(median(engagement_rate::DECIMAL(18, 6)), 4)::DOUBLE AS median_engagement_rate
    FROM known_videos
    GROUP BY ALL
    HAVING videos_uploaded >= 2
)
WINDOW best_first AS (PARTITION BY channel_id ORDER BY median_engagement_rate DESC NULLS FIRST)
