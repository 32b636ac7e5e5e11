SELECT channel_id,
    round(avg(vvi)::DECIMAL(24, 7), 2)::DOUBLE AS channel_avg_vvi,
    round(stddev_samp(vvi)::DECIMAL(24, 8), 2)::DOUBLE AS channel_stddev_vvi
FROM videos
GROUP BY channel_id
