-- The videos with their UTC calendar parts, and their channel's name where the channel is known.
SELECT videos.*, channel_name,
    make_timestamp(epoch_us(published_at)) AS utc,
    utc::DATE AS published_date,
    date_trunc('month', utc)::DATE AS month_start,
    dayname(utc) AS day_of_week,
    isodow(utc)::INTEGER AS day_number,
    hour(utc)::INTEGER AS hour_of_day
FROM videos
LEFT JOIN channels USING (channel_id)
