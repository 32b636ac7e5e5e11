SELECT channel_id, size_band, rate::DOUBLE AS avg_engagement_rate,
    count(*) OVER band AS peer_count,
    round(median(rate::DECIMAL(18, 6)) OVER band, 4)::DOUBLE AS peer_median,
    rank() OVER (band ORDER BY rate DESC) AS peer_rank
FROM (
    SELECT channel_id, if(subscribers > 0, length(subscribers::VARCHAR), 0)::INTEGER AS size_band,
        round(avg(engagement_rate)::DECIMAL(24, 10), 4) AS rate
    FROM channels
    JOIN videos USING (channel_id)
    GROUP BY ALL
    HAVING rate IS NOT NULL
)
WINDOW band AS (PARTITION BY size_band)
