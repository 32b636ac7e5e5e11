-- uses: timed_videos
SELECT * FROM timed_videos WHERE channel_name IS NOT NULL
