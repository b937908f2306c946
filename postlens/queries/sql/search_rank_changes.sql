WITH aged AS (
    SELECT *, dense_rank() OVER (PARTITION BY query_text ORDER BY requested_at DESC, response_id DESC) AS age
    FROM {{scan_search_hits}}
    JOIN (SELECT DISTINCT response_id, requested_at FROM search_responses) USING (response_id)
    WHERE link IS NOT NULL
)
SELECT query_text, link,
       min(rank) FILTER (age = 2) AS previous_rank,
       min(rank) FILTER (age = 1) AS current_rank,
       CASE WHEN previous_rank IS NULL THEN 'entered' WHEN current_rank IS NULL THEN 'left'
            WHEN current_rank < previous_rank THEN 'up' WHEN current_rank > previous_rank THEN 'down'
            ELSE 'same' END AS movement
FROM aged
WHERE age <= 2 AND query_text IN (SELECT query_text FROM aged WHERE age = 2)
GROUP BY query_text, link
