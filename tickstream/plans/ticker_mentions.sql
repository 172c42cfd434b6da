-- Distinct posts mentioning each cashtag symbol per UTC day of the post's least creation time.
WITH rows AS (SELECT * FROM post_listings WHERE post_id IS NOT NULL AND title IS NOT NULL),
firsts AS (SELECT post_id, min(created_utc) AS created_utc FROM rows GROUP BY 1),
m AS (
    SELECT DISTINCT post_id, unnest(regexp_extract_all(title, '\$([A-Z]{1,5})(?:[^A-Za-z0-9]|$)', 1)) AS symbol FROM rows
)
SELECT symbol, CAST(to_timestamp(floor(created_utc)) AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT post_id) AS posts
FROM m JOIN firsts USING (post_id) GROUP BY 1, 2
