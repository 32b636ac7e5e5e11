-- uses: content_lifecycle
SELECT channel_id, count(*) AS total_videos,
    count(*) FILTER (class = 'Evergreen') AS evergreen_videos,
    count(*) FILTER (class = 'Viral Spike') AS viral_videos,
    count(*) FILTER (class = 'Decaying') AS decaying_videos,
    count(*) FILTER (class = 'Stable') AS stable_videos,
    count(*) FILTER (class = 'Recent Upload') AS recent_videos,
    coalesce(sum(views) FILTER (class = 'Evergreen'), 0) / nullif(sum(views), 0) AS evergreen_view_share
FROM videos
JOIN (SELECT video_id, classed.content_lifecycle AS class FROM content_lifecycle AS classed) USING (video_id)
GROUP BY channel_id
