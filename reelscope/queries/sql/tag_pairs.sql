WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS uses FROM video_tags WHERE tag <> '' GROUP BY video_id, tag
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS shared_videos,
    shared_videos / (a.uses + b.uses - shared_videos) AS jaccard,
    shared_videos * (SELECT count(DISTINCT video_id) FROM named) / (a.uses * b.uses) AS lift
FROM named AS a
JOIN named AS b ON a.video_id = b.video_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.uses, b.uses
HAVING shared_videos >= 2
