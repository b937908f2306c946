WITH attempts AS (
    SELECT *, http_status = 200 AND html IS NOT NULL AS is_page,
           fetched_at > lag(fetched_at) OVER (PARTITION BY fetched_url ORDER BY fetched_at, fetch_id)
               + INTERVAL 15 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM page_fetches)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY fetched_url ORDER BY fetched_at, fetch_id) AS burst
    FROM attempts
)
SELECT fetched_url, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS attempts,
       count(*) FILTER (is_page) AS pages, min(fetched_at) FILTER (is_page) AS first_page_at
FROM numbered
GROUP BY fetched_url, burst
