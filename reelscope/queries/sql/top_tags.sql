-- uses: selected_videos
SELECT filter_id, row_number() OVER (PARTITION BY filter_id ORDER BY count(*) DESC, tag)::INTEGER AS tag_rank,
    tag, count(*) AS video_count
FROM selected_videos
JOIN video_tags USING (video_id)
GROUP BY filter_id, tag
QUALIFY tag_rank <= 15
