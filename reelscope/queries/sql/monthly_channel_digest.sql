-- uses: timed_videos
WITH activity AS (
    SELECT channel_id, month_start, video_id AS upload FROM timed_videos
    UNION ALL BY NAME
    SELECT channel_id, date_trunc('month', make_timestamp(epoch_us(c.published_at)))::DATE AS month_start,
        comment_id, sentiment_compound
    FROM video_comments AS c
    JOIN videos USING (video_id)
    WHERE c.published_at IS NOT NULL
), months AS (
    SELECT channel_id, month_start, count(upload) AS uploads, count(comment_id) AS comment_count,
        round(avg(sentiment_compound)::DECIMAL(24, 11), 4) AS score
    FROM activity
    GROUP BY ALL
)
SELECT * EXCLUDE (score), score::DOUBLE AS avg_score,
    CASE WHEN count(score) OVER earlier >= 3 AND min(score) OVER earlier < max(score) OVER earlier THEN
        round(((score - avg(score) OVER earlier) / stddev_samp(score) OVER earlier)::DECIMAL(24, 10), 2)::DOUBLE
    END AS score_zscore,
    coalesce(abs(score_zscore) >= 3, false) AS is_anomaly
FROM months
WINDOW earlier AS (PARTITION BY channel_id ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
