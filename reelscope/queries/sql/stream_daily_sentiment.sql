SELECT channel_id, make_timestamp(epoch_us(c.published_at))::DATE AS comment_date,
    count(*) AS comment_count,
    count(*) FILTER (sentiment_label = 'Positive') AS positive_comments,
    count(*) FILTER (sentiment_label = 'Neutral') AS neutral_comments,
    count(*) FILTER (sentiment_label = 'Negative') AS negative_comments,
    round(avg(sentiment_compound)::DECIMAL(24, 11), 4)::DOUBLE AS avg_score
FROM video_comments AS c
JOIN videos USING (video_id)
WHERE c.published_at IS NOT NULL
GROUP BY ALL
