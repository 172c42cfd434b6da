-- The headline of the three days before that resembles each forum post most.
WITH messages AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", TRY(decode(value)) AS txt
    FROM feed_log WHERE topic = 'stock_news'
),
parsed AS (
    SELECT "partition", "offset", "timestamp",
           CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS d
    FROM messages
),
headlines AS (
    SELECT "partition", "offset", "timestamp",
           COALESCE(CASE WHEN json_type(d, '$.headline') = 'VARCHAR' THEN json_extract_string(d, '$.headline') END,
                    CASE WHEN json_type(d, '$.title') = 'VARCHAR' THEN json_extract_string(d, '$.title') END) AS headline,
           CASE WHEN json_type(d, '$.source') = 'VARCHAR' THEN json_extract_string(d, '$.source') END AS source,
           CASE WHEN json_type(d, '$.published_at') = 'VARCHAR' THEN json_extract_string(d, '$.published_at') END AS published_at
    FROM parsed
),
texts AS (
    SELECT headline, list_distinct(regexp_extract_all(lower(headline), '[a-z0-9]+')) AS words FROM headlines WHERE headline IS NOT NULL GROUP BY headline
),
weights AS (
    SELECT word, ln(((SELECT count(*) FROM texts) + 1) / (count(*) + 1)) AS weight FROM (SELECT unnest(words) AS word FROM texts) GROUP BY word
),
posts AS (
    SELECT post_id, min(created_utc) AS created, first(title ORDER BY created_utc, title) AS title
    FROM post_listings WHERE post_id IS NOT NULL AND title IS NOT NULL AND created_utc IS NOT NULL GROUP BY post_id
),
titles AS (SELECT DISTINCT title, unnest(list_distinct(regexp_extract_all(lower(title), '[a-z0-9]+'))) AS word FROM posts),
title_words AS (SELECT title, word, COALESCE(weight, ln((SELECT count(*) FROM texts) + 1)) AS weight FROM titles LEFT JOIN weights USING (word)),
news_words AS (SELECT headline, word, weight FROM (SELECT headline, unnest(words) AS word FROM texts) JOIN weights USING (word)),
shared AS (SELECT title, headline, sum(t.weight) AS common FROM title_words t JOIN news_words USING (word) GROUP BY ALL),
alike AS (
    SELECT title, headline, common / (t.total + n.total - common) AS similarity
    FROM shared JOIN (SELECT title, sum(weight) AS total FROM title_words GROUP BY 1) t USING (title)
    JOIN (SELECT headline, sum(weight) AS total FROM news_words GROUP BY 1) n USING (headline)
    WHERE common > 0 AND common / (t.total + n.total - common) >= 0.4
)
SELECT post_id, first(headline ORDER BY round(similarity, 9) DESC, headline) AS headline, max(similarity) AS similarity
FROM posts JOIN alike USING (title) JOIN headlines h USING (headline)
WHERE epoch_us(h."timestamp") BETWEEN round(created * 1000000) - 72 * 3600000000 AND round(created * 1000000)
GROUP BY post_id
