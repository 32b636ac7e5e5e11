-- uses: selected_videos
SELECT *
FROM (
    SELECT filter_id, day_number, day_of_week, printf('h%02d', hour_of_day) AS slot,
        round(avg(engagement_rate)::DECIMAL(24, 10), 2)::DOUBLE AS rate
    FROM selected_videos
    GROUP BY ALL
) PIVOT (max(rate) FOR slot IN (
    'h00', 'h01', 'h02', 'h03', 'h04', 'h05', 'h06', 'h07', 'h08', 'h09', 'h10', 'h11',
    'h12', 'h13', 'h14', 'h15', 'h16', 'h17', 'h18', 'h19', 'h20', 'h21', 'h22', 'h23'
))
