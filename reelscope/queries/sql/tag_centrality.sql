-- uses: tag_pairs
WITH RECURSIVE links AS (
    SELECT *, shared_videos / sum(shared_videos) OVER (PARTITION BY tag) AS share
    FROM (SELECT unnest([tag_a, tag_b]) AS tag, unnest([tag_b, tag_a]) AS neighbour, shared_videos FROM tag_pairs)
), nodes AS (
    SELECT tag, count(*) AS neighbours FROM links GROUP BY tag
), walk (step, tag, centrality) AS (
    SELECT 0, tag, 1 / (SELECT count(*) FROM nodes) FROM nodes
    UNION ALL
    SELECT step + 1, neighbour, 0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(centrality * share)
    FROM walk
    JOIN links USING (tag)
    WHERE step < 20
    GROUP BY step, neighbour
)
SELECT tag, neighbours, centrality FROM nodes JOIN walk USING (tag) WHERE step = 20
