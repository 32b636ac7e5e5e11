-- uses: known_videos
SELECT day_of_week, hour_of_day, printf('%02d:00', hour_of_day) AS time_slot,
    count(*) AS videos_uploaded,
    round(median(engagement_rate::DECIMAL(18, 6)), 4)::DOUBLE AS median_engagement_rate,
    round(avg(engagement_rate)::DECIMAL(24, 10), 4)::DOUBLE AS avg_engagement_rate,
    round(avg(views)) AS avg_views,
    round(avg(vvi)::DECIMAL(24, 7), 2)::DOUBLE AS avg_vvi,
    if(percent_rank() OVER (ORDER BY median_engagement_rate DESC NULLS FIRST) <= 0.2, 'Peak Window', 'Standard')
        AS window_type
FROM known_videos
GROUP BY day_of_week, day_number, hour_of_day
HAVING videos_uploaded >= 2
ORDER BY median_engagement_rate DESC NULLS FIRST, day_number % 7, hour_of_day
LIMIT 20
