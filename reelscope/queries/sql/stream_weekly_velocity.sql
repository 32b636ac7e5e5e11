SELECT to_timestamp(first_day * 86400) AS window_start, to_timestamp((first_day + 7) * 86400) AS window_end,
    duration_bucket, count(*) AS video_count, avg(vvi) AS avg_vvi
FROM (SELECT *, floor(epoch(published_at) / 86400) - unnest(range(7)) AS first_day FROM videos)
WHERE duration_bucket IN ('Short', 'Medium', 'Long', 'Extended')
GROUP BY ALL
