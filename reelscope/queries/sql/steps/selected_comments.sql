-- uses: selected_videos
SELECT filter_id, sentiment_label,
    (coalesce(len(sentiment_labels), 0) = 0 OR list_contains(sentiment_labels, sentiment_label)) IS TRUE AS in_labels
FROM selected_videos
JOIN video_comments USING (video_id)
