-- URLs one fetch lists under both tracked communities, with the least rank in each.
SELECT fetch_id, url, min(rank) FILTER (WHERE subreddit = 'stocks') AS stocks_rank,
       min(rank) FILTER (WHERE subreddit = 'wallstreetbets') AS wsb_rank
FROM post_listings WHERE fetch_error IS NULL AND url IS NOT NULL AND subreddit IN ('stocks', 'wallstreetbets')
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE subreddit = 'stocks') > 0 AND count(*) FILTER (WHERE subreddit = 'wallstreetbets') > 0
