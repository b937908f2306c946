SELECT replace(replace(replace(fetched_url, 'https://', ''), 'http://', ''), '/', '_') AS record_key,
       fetch_id, fetched_url, 'html_temp/' || record_key || '.html' AS source_file,
       strlen(html) AS html_bytes, sha256(html) AS html_sha256
FROM page_fetches
WHERE http_status = 200 AND html IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY fetched_at DESC, fetch_id DESC) = 1
