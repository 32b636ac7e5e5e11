-- uses: tag_pairs
WITH RECURSIVE links AS (
    SELECT unnest([tag_a, tag_b]) AS tag, unnest([tag_b, tag_a]) AS neighbour FROM tag_pairs WHERE jaccard >= 0.2
), reach (origin, tag) AS (
    SELECT DISTINCT tag, tag FROM video_tags WHERE tag <> ''
    UNION
    SELECT origin, neighbour FROM reach JOIN links USING (tag) WHERE neighbour > origin
), members AS (
    SELECT tag, min(origin) AS topic FROM reach GROUP BY tag
)
SELECT *
FROM members
JOIN (
    SELECT topic, count(DISTINCT tag) AS topic_tags, count(DISTINCT video_id) AS topic_videos
    FROM members
    JOIN video_tags USING (tag)
    GROUP BY topic
) USING (topic)
