-- uses: video_items
-- DuckDB lowers one character at a time, so Unicode's rules for the dotted I and the final sigma are spelt out.
SELECT DISTINCT page_id, place, id AS video_id,
    raw.replace('İ', 'i' || chr(775))
        .regexp_replace('([\p{Lu}\p{Ll}])Σ([^\p{Lu}\p{Ll}]|$)', '\1ς\2', 'g')
        .lower()
        .regexp_replace('^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS tag
FROM (SELECT *, unnest(tags) AS raw FROM video_items WHERE is_good)
WHERE raw IS NOT NULL
