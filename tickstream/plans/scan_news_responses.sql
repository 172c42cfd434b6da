-- Landed news responses with the length of their articles array (NULL when there is none).
SELECT response_id, search_term, requested_at,
       CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.articles') = 'ARRAY'
            THEN CAST(json_array_length(body, '$.articles') AS INTEGER) END AS articles
FROM news_responses
