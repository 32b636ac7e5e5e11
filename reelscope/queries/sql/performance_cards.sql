-- uses: video_measures, top_channel
SELECT filter_id, total_videos, avg_engagement_rate, avg_vvi, avg_sentiment, top_channel_name
FROM video_measures
JOIN top_channel USING (filter_id)
