-- uses: timed_videos
-- The videos within each filter's dates, and whether its channel and length slicers let them through.
SELECT filter_id, sentiment_labels, timed_videos.*,
    (coalesce(len(channel_names), 0) = 0 OR list_contains(channel_names, channel_name)) IS TRUE AS in_channels,
    (coalesce(len(duration_buckets), 0) = 0 OR list_contains(duration_buckets, duration_bucket)) IS TRUE AS in_buckets
FROM dashboard_filters
JOIN timed_videos
    ON published_date BETWEEN coalesce(date_from, DATE '-infinity') AND coalesce(date_to, DATE 'infinity')
