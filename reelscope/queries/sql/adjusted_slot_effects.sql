-- uses: timed_videos
-- Each step refits one of the three effects, so thirty steps are ten sweeps.
WITH RECURSIVE fit AS (
    SELECT 0 AS step, channel_id, duration_bucket, day_of_week, hour_of_day,
        engagement_rate::DOUBLE AS rate, avg(rate) OVER () AS overall,
        0e0 AS by_channel, 0e0 AS by_length, 0e0 AS by_slot
    FROM timed_videos
    WHERE engagement_rate IS NOT NULL
    UNION ALL
    SELECT step + 1, channel_id, duration_bucket, day_of_week, hour_of_day, rate, overall,
        if(step % 3 = 0, avg(rate - overall - by_length - by_slot) OVER (PARTITION BY channel_id), by_channel),
        if(step % 3 = 1, avg(rate - overall - by_channel - by_slot) OVER (PARTITION BY duration_bucket), by_length),
        if(step % 3 = 2,
            avg(rate - overall - by_channel - by_length) OVER (PARTITION BY day_of_week, hour_of_day), by_slot)
    FROM fit
    WHERE step < 30
)
SELECT day_of_week, hour_of_day, count(*) AS video_count, avg(rate) AS raw_rate,
    any_value(overall + by_slot) AS adjusted_rate
FROM fit
WHERE step = 30
GROUP BY ALL
