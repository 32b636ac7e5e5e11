-- uses: selected_comments
SELECT filter_id, labelled_comments,
    coalesce(positive / nullif(labelled_comments, 0), 0) AS sentiment_ratio,
    round((100 * COLUMNS('^(positive|neutral|negative)$') / nullif(labelled_comments, 0))::DECIMAL(24, 11), 1) || '%'
        AS '\1_pct'
FROM (
    SELECT filter_id,
        count(sentiment_label) AS labelled_comments,
        count(*) FILTER (sentiment_label = 'Positive') AS positive,
        count(*) FILTER (sentiment_label = 'Neutral') AS neutral,
        count(*) FILTER (sentiment_label = 'Negative') AS negative
    FROM dashboard_filters
    LEFT JOIN selected_comments USING (filter_id)
    GROUP BY filter_id
)
