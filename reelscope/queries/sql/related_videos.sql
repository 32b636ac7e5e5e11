WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY video_id) AS size FROM video_tags WHERE tag <> '' GROUP BY video_id, tag
), matches AS (
    SELECT a.video_id, b.video_id AS related_id, count(*) AS shared_tags,
        shared_tags / (a.size + b.size - shared_tags) AS similarity
    FROM named AS a
    JOIN named AS b ON a.tag = b.tag AND a.video_id <> b.video_id
    GROUP BY a.video_id, b.video_id, a.size, b.size
    HAVING similarity >= 0.5
)
SELECT video_id,
    row_number() OVER (PARTITION BY video_id ORDER BY similarity DESC, related_id)::INTEGER AS related_rank,
    related_id, shared_tags, similarity
FROM matches
QUALIFY related_rank <= 5
