-- Five highest-scoring posts per UTC fetch day and community.
WITH b AS (
    SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, subreddit, post_id, max(score) AS score
    FROM post_listings WHERE post_id IS NOT NULL AND score IS NOT NULL GROUP BY 1, 2, 3
),
r AS (SELECT *, row_number() OVER (PARTITION BY day, subreddit ORDER BY score DESC, post_id) AS rank FROM b)
SELECT day, subreddit, CAST(rank AS INTEGER) AS rank, post_id, score FROM r WHERE rank <= 5
