-- uses: dated_selection
WITH leaders AS (
    SELECT filter_id, channel_name, round(avg(engagement_rate)::DECIMAL(24, 10), 2) AS rate
    FROM dated_selection
    WHERE in_buckets AND channel_name IS NOT NULL AND engagement_rate IS NOT NULL
    GROUP BY filter_id, channel_id, channel_name
    QUALIFY rank() OVER (PARTITION BY filter_id ORDER BY rate DESC) = 1
)
SELECT filter_id,
    if(count(DISTINCT channel_name) = 1, min(channel_name), NULL) AS top_channel_name,
    max(rate)::DOUBLE AS top_rate,
    count(rate) AS tied_channels
FROM dashboard_filters
LEFT JOIN leaders USING (filter_id)
GROUP BY filter_id
