-- uses: landed_pages
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
    CASE
        WHEN answer IS NULL THEN 'unreadable'
        WHEN (answer ->> '$.error') IS NULL THEN 'ok'
        WHEN (answer ->> '$.error.code') = '403' AND (answer ->> '$.error.errors[0].reason') = 'commentsDisabled'
            THEN 'disabled'
        WHEN (answer ->> '$.error.code') IN ('429', '500', '503') THEN 'retried'
        ELSE 'failed'
    END AS outcome,
    count(*) AS page_count
FROM landed_pages
WHERE source = 'comment'
GROUP BY ALL
