-- uses: crawled_videos
WITH parts AS (
    SELECT crawl_id, video_id, duration,
        regexp_full_match(duration, replace('P(nW|(nD)?(T(nH)?(nM)?(nS)?)?)', 'n', '\d+(\.\d+)?')) AS readable,
        [
            coalesce(try_cast(part[:-2] AS DECIMAL(26, 15)), 2147483648)
                * (MAP {'W': 604800, 'D': 86400, 'H': 3600, 'M': 60, 'S': 1})[part[-1]]
            FOR part IN regexp_extract_all(duration, '[\d.]+[WDHMS]')
        ] AS seconds
    FROM crawled_videos
)
SELECT crawl_id, video_id,
    coalesce(try_cast(floor(if(readable, list_sum(seconds), 0)) AS INTEGER), 0) AS duration_seconds,
    CASE WHEN duration_seconds >= 1200 THEN 'Extended' WHEN duration_seconds >= 600 THEN 'Long'
        WHEN duration_seconds >= 180 THEN 'Medium' ELSE 'Short' END AS duration_bucket
FROM parts
