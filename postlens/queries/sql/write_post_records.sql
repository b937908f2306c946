WITH addressed AS (
    SELECT *, if(writer = 'keyword', fetched_url, coalesce(nullif(url, ''), source_file)) AS address
    FROM post_records
    WHERE writer IN ('keyword', 'folder')
)
SELECT replace(replace(replace(address, 'https://', ''), 'http://', ''), '/', '_') AS record_key,
       record_id, url, title, author, content, likes, comments, date_published, images,
       len(raw_jsonld)::INT AS jsonld_values
FROM addressed
WHERE address <> ''
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY parsed_at DESC, record_id DESC) = 1
