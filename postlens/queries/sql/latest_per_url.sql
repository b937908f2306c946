WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY parsed_at, record_id) AS pos
    FROM (SELECT DISTINCT * FROM post_records)
)
SELECT record_id, batch_id, url, min(pos) OVER w AS first_pos, count(*) OVER w AS records,
       title, author, likes, comments
FROM numbered
WINDOW w AS (PARTITION BY batch_id, url, if(url IS NULL, record_id, NULL))
QUALIFY pos = max(pos) OVER w
