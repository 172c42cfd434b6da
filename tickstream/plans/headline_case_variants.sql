-- Normalized headlines (lower case, white space collapsed) with more than one raw spelling.
WITH m AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", TRY(decode(value)) AS txt
    FROM feed_log WHERE topic = 'stock_news'
),
j AS (
    SELECT "partition", "offset", "timestamp",
           CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS d
    FROM m
),
h AS (
    SELECT "partition", "offset", "timestamp",
           COALESCE(CASE WHEN json_type(d, '$.headline') = 'VARCHAR' THEN json_extract_string(d, '$.headline') END,
                    CASE WHEN json_type(d, '$.title') = 'VARCHAR' THEN json_extract_string(d, '$.title') END) AS headline,
           CASE WHEN json_type(d, '$.source') = 'VARCHAR' THEN json_extract_string(d, '$.source') END AS source,
           CASE WHEN json_type(d, '$.published_at') = 'VARCHAR' THEN json_extract_string(d, '$.published_at') END AS published_at
    FROM j
),
nb AS (SELECT * FROM h WHERE headline IS NOT NULL AND NOT regexp_full_match(headline, '\s*')),
n AS (SELECT headline, trim(regexp_replace(lower(headline), '[\s\x{00A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1680}\x{0085}]+', ' ', 'g')) AS normalized FROM h WHERE headline IS NOT NULL)
SELECT normalized, count(DISTINCT headline) AS variants, count(*) AS messages
FROM n WHERE normalized <> '' GROUP BY 1 HAVING count(DISTINCT headline) > 1
