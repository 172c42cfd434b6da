WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS words
    FROM documents
),
occurrences AS (SELECT doc_id, lang, source, unnest(words) AS term FROM docs),
kept AS (SELECT lang, term FROM occurrences GROUP BY lang, term HAVING count(DISTINCT doc_id) >= 10),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS n FROM occurrences SEMI JOIN kept USING (lang, term) GROUP BY ALL),
by_source AS (
    SELECT g.lang, g.source, k.term, coalesce(c.n, 0)::HUGEINT AS n
    FROM groups g JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)
),
of_source AS (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 2) // (sum(n) OVER w + 2 * count(*) OVER w)::HUGEINT AS p
    FROM by_source WINDOW w AS (PARTITION BY lang, source)
),
by_lang AS (SELECT lang, term, sum(n)::HUGEINT AS n FROM by_source GROUP BY ALL),
of_lang AS (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 2) // (sum(n) OVER w + 2 * count(*) OVER w)::HUGEINT AS q
    FROM by_lang WINDOW w AS (PARTITION BY lang)
),
found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
        coalesce((
            SELECT sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p))
            FROM of_source x JOIN of_source y USING (lang, term)
            WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    UNION ALL
    SELECT s.lang, s.source, 'term', s.term, (p - q) * (p - q) // (p + q)
    FROM of_source s JOIN of_lang l USING (lang, term)
    WHERE s.n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM found
QUALIFY part = 'pair' OR rank <= 10
