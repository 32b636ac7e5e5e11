-- uses: selected_comments
SELECT filter_id, sentiment_label, count(*) AS comment_count,
    round((100 * comment_count / sum(comment_count) OVER (PARTITION BY filter_id))::DECIMAL(24, 11), 2)::DOUBLE AS pct
FROM selected_comments
WHERE in_labels
GROUP BY filter_id, sentiment_label
