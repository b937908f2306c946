WITH jobs(writer, turn) AS (
    VALUES ('folder', 1), ('keyword', 2), ('campaign', 3)
), records AS (
    SELECT r.*, turn, parsed_at, coalesce('url ' || url, 'record ' || record_id) AS target
    FROM {{project_master_rows}} AS r
    JOIN (SELECT DISTINCT record_id, parsed_at FROM post_records) USING (record_id)
    JOIN jobs USING (writer)
), writes AS (
    SELECT if(url IS NOT NULL AND row_no = min(row_no) OVER (PARTITION BY url), 'url ' || url, 'row ' || row_no) AS target,
           0 AS turn, likes, description
    FROM post_master
    UNION ALL BY NAME
    SELECT target, turn, writer, parsed_at, record_id, likes, description FROM records
), rows_after AS (
    SELECT jobs.writer,
           count(*) FILTER (w.turn = jobs.turn) AS records,
           min(w.turn) < jobs.turn AS existed,
           bool_or(w.turn BETWEEN 1 AND jobs.turn - 1) AS touched_before,
           last(likes ORDER BY w.turn, parsed_at, record_id) AS likes,
           last(description ORDER BY w.turn, parsed_at, record_id)
               FILTER (w.writer IS DISTINCT FROM 'campaign') AS description
    FROM jobs JOIN writes AS w ON w.turn <= jobs.turn
    GROUP BY jobs.writer, jobs.turn, target
)
SELECT writer,
       coalesce(sum(records), 0)::BIGINT AS records,
       count(*) FILTER (records > 0 AND NOT existed) AS rows_added,
       count(*) FILTER (records > 0 AND existed) AS rows_updated,
       count(*) FILTER (records > 0 AND touched_before) AS rows_contested,
       count(existed) AS master_rows,
       try_cast(coalesce(sum(likes), 0) AS BIGINT) AS total_likes,
       count(description) AS with_description
FROM jobs LEFT JOIN rows_after USING (writer)
GROUP BY writer
