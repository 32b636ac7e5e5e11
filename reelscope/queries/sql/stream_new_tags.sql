-- uses: item_tags
SELECT video_id, tag FROM item_tags WHERE length(tag) <= 255
EXCEPT
SELECT video_id, tag FROM video_tags
