-- uses: known_videos
SELECT channel_id, row_number() OVER (PARTITION BY channel_id ORDER BY count(*) DESC, tag)::INTEGER AS tag_rank,
    tag, count(*) AS video_count, round(avg(engagement_rate)::DECIMAL(24, 10), 4)::DOUBLE AS avg_engagement_rate
FROM known_videos
JOIN video_tags USING (video_id)
GROUP BY channel_id, tag
QUALIFY tag_rank <= 15
