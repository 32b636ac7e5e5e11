-- uses: selected_videos
SELECT filter_id, comment_id, video_id, channel_id, channel_name, title, comment_text,
    comment_likes::BIGINT AS comment_likes, sentiment_compound::DOUBLE AS sentiment_compound, sentiment_label,
    video_comments.published_at
FROM selected_videos
JOIN video_comments USING (video_id)
WHERE coalesce(len(sentiment_labels), 0) = 0 OR list_contains(sentiment_labels, sentiment_label)
