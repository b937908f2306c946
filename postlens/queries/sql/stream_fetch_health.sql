SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS attempts,
       count(html) FILTER (http_status = 200) AS pages,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status IS NULL) AS no_answer,
       attempts - pages - throttled - no_answer AS other_failures,
       (attempts - pages) / attempts AS failure_rate
FROM (SELECT DISTINCT * FROM page_fetches)
GROUP BY hour_start
