SELECT response_id, link, requested_at, fetch_id,
       date_diff('microsecond', requested_at, fetched_at) / 1e6 AS wait_seconds
FROM {{found_post_links}}
LEFT JOIN (FROM page_fetches WHERE http_status = 200 AND html IS NOT NULL)
    ON fetched_url = link AND fetched_at BETWEEN requested_at AND requested_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY response_id, link ORDER BY fetched_at, fetch_id) = 1
