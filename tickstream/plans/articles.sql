-- Rows of the news ingest: first five articles of each valid response, all or nothing.
WITH r AS (SELECT response_id, body, CASE WHEN json_valid(body) THEN body::JSON END AS d FROM news_responses),
a AS (
    SELECT response_id, json_extract(d, '$.articles') AS arts
    FROM r WHERE json_type(d) = 'OBJECT' AND json_type(d, '$.articles') = 'ARRAY'
),
e AS (
    SELECT response_id, unnest(range(1, CAST(json_array_length(arts) AS BIGINT) + 1)) AS position, arts FROM a
),
x AS (
    SELECT response_id, position, json_extract(arts, '$[' || (position - 1) || ']') AS el FROM e
),
c AS (
    SELECT *,
           COALESCE(json_type(el) = 'OBJECT' AND json_exists(el, '$.title') AND json_exists(el, '$.url')
                    AND json_exists(el, '$.publishedAt') AND json_type(el, '$.source') = 'OBJECT'
                    AND json_exists(el, '$.source.name'), false) AS complete,
           CASE WHEN json_type(el, '$.title') = 'VARCHAR' THEN json_extract_string(el, '$.title') END AS title,
           CASE WHEN json_type(el, '$.source.name') = 'VARCHAR' THEN json_extract_string(el, '$.source.name') END AS source,
           CASE WHEN json_type(el, '$.publishedAt') = 'VARCHAR' THEN json_extract_string(el, '$.publishedAt') END AS published_at,
           CASE WHEN json_type(el, '$.url') = 'VARCHAR' THEN json_extract_string(el, '$.url') END AS url
    FROM x
),
bad AS (SELECT DISTINCT response_id FROM c WHERE position <= 5 AND NOT complete),
accepted AS (
    SELECT response_id, CAST(position AS INTEGER) AS position, title, source, published_at, url
    FROM c WHERE position <= 5 AND response_id NOT IN (SELECT response_id FROM bad)
)
SELECT * FROM accepted
