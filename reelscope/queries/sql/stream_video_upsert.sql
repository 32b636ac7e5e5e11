-- uses: load_videos
SELECT * EXCLUDE (outcome) FROM load_videos
