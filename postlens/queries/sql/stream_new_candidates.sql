SELECT link AS url, requested_at AS first_seen_at, response_id AS first_response_id,
       query_text AS first_query, count(*) OVER (PARTITION BY link) AS responses
FROM {{found_post_links}}
QUALIFY row_number() OVER (PARTITION BY link ORDER BY requested_at, response_id) = 1
