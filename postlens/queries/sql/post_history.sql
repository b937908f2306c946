WITH readings AS (
    SELECT DISTINCT url, parsed_at, record_id, title, content
    FROM post_records
    WHERE url IS NOT NULL AND content IS NOT NULL
), edits AS (
    SELECT *, title IS DISTINCT FROM lag(title) OVER w OR content IS DISTINCT FROM lag(content) OVER w AS edit
    FROM readings
    WINDOW w AS (PARTITION BY url ORDER BY parsed_at, record_id)
), numbered AS (
    SELECT *, (sum(edit::INT) OVER (PARTITION BY url ORDER BY parsed_at, record_id))::INT AS version_no
    FROM edits
)
SELECT url, version_no, title, content, count(*) AS records, min(parsed_at) AS valid_from,
       lead(min(parsed_at)) OVER (PARTITION BY url ORDER BY version_no) AS valid_to
FROM numbered
GROUP BY url, version_no, title, content
