-- uses: normalize_tags
SELECT video_id, tag, 'kept' AS outcome FROM video_tags
UNION
SELECT video_id, tag, 'inserted' FROM normalize_tags ANTI JOIN video_tags USING (video_id, tag) WHERE length(tag) <= 255
