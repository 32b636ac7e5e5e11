-- uses: selected_videos, selected_comments
SELECT filter_id,
    (SELECT count(*) FROM channels
        WHERE coalesce(len(channel_names), 0) = 0 OR list_contains(channel_names, channel_name)) AS channel_rows,
    (SELECT count(*) FROM selected_videos AS s WHERE s.filter_id = f.filter_id) AS video_rows,
    (SELECT count(*) FROM selected_comments AS s WHERE s.filter_id = f.filter_id AND in_labels) AS comment_rows,
    (SELECT count(*) FROM selected_videos AS s JOIN video_tags USING (video_id)
        WHERE s.filter_id = f.filter_id) AS tag_rows
FROM dashboard_filters AS f
