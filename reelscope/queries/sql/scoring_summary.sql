-- uses: score_comments
SELECT count(*) AS scored_comments,
    count(*) FILTER (sentiment_label = 'Positive') AS positive_comments,
    count(*) FILTER (sentiment_label = 'Neutral') AS neutral_comments,
    count(*) FILTER (sentiment_label = 'Negative') AS negative_comments
FROM score_comments
