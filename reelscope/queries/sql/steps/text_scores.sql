-- uses: comment_items
-- The rule-based score of every stored or crawled text.
WITH texts AS (
    SELECT comment_text FROM video_comments WHERE comment_text <> ''
    UNION
    SELECT comment_text FROM comment_items WHERE comment_text <> ''
), split AS (
    SELECT comment_text, [
        trim(piece, '!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~')
        FOR piece IN regexp_split_to_array(comment_text, '[\pZ\t-\r\x1c-\x1f\x85]+')
    ] AS pieces, [piece FOR piece IN pieces IF length(piece) >= 2] AS kept
    FROM texts
), tokens AS (
    SELECT comment_text, word, place, valence,
        CASE kind WHEN 'booster' THEN 0.293 WHEN 'dampener' THEN -0.293 ELSE 0.0 END AS degree,
        CASE kind WHEN 'negator' THEN -0.74 ELSE 1.0 END AS flip
    FROM (SELECT comment_text, unnest(kept) AS word, generate_subscripts(kept, 1) AS place FROM split)
    LEFT JOIN sentiment_lexicon ON token = lower(word)
), context AS (
    SELECT comment_text, place, valence,
        if(word = upper(word) AND word <> lower(word) AND regexp_matches(comment_text, '\p{Ll}'), 0.733, 0.0)
            + lag(degree, 1, 0) OVER text_order
            + lag(degree, 2, 0) OVER text_order * 0.95
            + lag(degree, 3, 0) OVER text_order * 0.9 AS extra,
        lag(flip, 1, 1) OVER text_order * lag(flip, 2, 1) OVER text_order * lag(flip, 3, 1) OVER text_order AS negation,
        min(place) FILTER (lower(word) = 'but') OVER (PARTITION BY comment_text) AS turn
    FROM tokens
    WINDOW text_order AS (PARTITION BY comment_text ORDER BY place)
), sums AS (
    SELECT comment_text,
        sum((sign(valence) * (abs(valence) + extra))::DECIMAL(24, 5) * negation
            * CASE WHEN place < turn THEN 0.5 WHEN place > turn THEN 1.5 ELSE 1.0 END) AS tone
    FROM context
    GROUP BY comment_text
)
SELECT comment_text,
    length(comment_text) - length(replace(comment_text, '!', '')) AS exclamations,
    length(comment_text) - length(replace(comment_text, '?', '')) AS questions,
    coalesce(tone + sign(tone) * (0.292 * least(exclamations, 4)
        + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END), 0)::DOUBLE AS total,
    (total / sqrt(total * total + 15))::DECIMAL(6, 4) AS score,
    CASE WHEN score >= 0.05 THEN 'Positive' WHEN score <= -0.05 THEN 'Negative' ELSE 'Neutral' END AS label
FROM texts
LEFT JOIN sums USING (comment_text)
