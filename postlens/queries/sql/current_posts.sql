-- The last record read for each post, with its engagement and its author's match key.
SELECT *,
       coalesce(likes, 0) + coalesce(comments, 0) + coalesce(reposts, 0) AS engagement,
       nullif(lower(trim(regexp_replace(author, '[\s\v\x1c-\x1f\x85\pZ]+', ' ', 'g'))), '') AS author_key
FROM post_records
WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY parsed_at DESC, record_id DESC) = 1
