-- Whether each news body is a JSON object holding an articles array.
SELECT response_id,
       CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND COALESCE(json_type(body, '$.articles') = 'ARRAY', false)
            ELSE false END AS accepted
FROM news_responses
