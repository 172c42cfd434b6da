-- Fetches, failed fetches, distinct posts and mean score per community and UTC fetch day.
WITH l AS (SELECT DISTINCT ON (fetch_id, subreddit, rank) *, CAST(timezone('UTC', fetched_at) AS DATE) AS day FROM post_listings)
SELECT subreddit, day, count(DISTINCT fetch_id) AS fetches,
       count(DISTINCT fetch_id) FILTER (WHERE fetch_error IS NOT NULL) AS failed,
       count(DISTINCT post_id) AS posts, avg(score) AS avg_score
FROM l GROUP BY 1, 2
