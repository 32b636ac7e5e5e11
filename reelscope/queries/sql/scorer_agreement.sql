-- uses: text_scores
WITH labels (name) AS (
    VALUES ('Positive'), ('Neutral'), ('Negative')
), compared AS (
    SELECT
        CASE WHEN stored >= 0.05 THEN 'Positive' WHEN stored <= -0.05 THEN 'Negative' ELSE 'Neutral' END AS old_label,
        label AS new_label,
        score::DECIMAL(8, 4) - stored AS shift
    FROM (SELECT comment_text, sentiment_compound AS stored FROM video_comments WHERE sentiment_compound IS NOT NULL)
    JOIN text_scores USING (comment_text)
)
SELECT old_label, new_label,
    count(shift) AS comment_count,
    round(avg(shift)::DECIMAL(24, 11), 4)::DOUBLE AS mean_shift,
    round(avg(abs(shift))::DECIMAL(24, 11), 4)::DOUBLE AS mean_gap
FROM (SELECT a.name AS old_label, b.name AS new_label FROM labels AS a, labels AS b)
LEFT JOIN compared USING (old_label, new_label)
GROUP BY old_label, new_label
