SELECT replace(replace(replace(fetched_url, 'https://', ''), 'http://', ''), '/', '_') AS record_key,
       count(DISTINCT fetched_url) AS addresses, min(fetched_url) AS first_address
FROM page_fetches
GROUP BY record_key
