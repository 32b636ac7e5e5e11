-- uses: timed_videos
SELECT video_id, channel_id, published_at,
    count(*) OVER past_week AS window_videos,
    avg(vvi) OVER past_week AS rolling_vvi
FROM timed_videos
WINDOW past_week AS (PARTITION BY channel_id ORDER BY utc RANGE INTERVAL 168 HOURS PRECEDING)
