"""Simple DuckDB reference SQL that defines the expected results of text queries in tests."""

COLLOCATIONS = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents)),
counts AS (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)])
            AS words
        FROM pieces, (VALUES (1), (2), (3)) AS sizes(size))
    GROUP BY ALL),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang),
candidates AS (SELECT * FROM counts WHERE len(words) > 1 AND f >= 10),
held AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, f FROM candidates WHERE len(words) = 3),
seams AS (
    SELECT c.*, unnest(range(1, len(c.words))) AS k
    FROM candidates c
    ANTI JOIN held h ON h.lang = c.lang AND h.words = c.words AND 100 * h.f >= 50 * c.f),
scored AS (
    SELECT s.lang, array_to_string(s.words, ' ') AS phrase, s.f AS a, x.f AS l, y.f AS r,
        (1000000::HUGEINT * s.f * s.f // (x.f::HUGEINT * y.f))::BIGINT AS score
    FROM seams s
    JOIN counts x ON x.lang = s.lang AND x.words = s.words[1:k]
    JOIN counts y ON y.lang = s.lang AND y.words = s.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY s.lang, s.words ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000"""
