WITH readings AS (
    SELECT DISTINCT record_id, url, parsed_at,
           coalesce(likes, 0) + coalesce(comments, 0) + coalesce(reposts, 0) AS engagement
    FROM post_records
    WHERE url IS NOT NULL
)
SELECT *,
       engagement - lag(engagement) OVER w AS gain,
       date_diff('microsecond', lag(parsed_at) OVER w, parsed_at) / 1e6 / 3600 AS hours,
       gain / nullif(hours, 0) AS gain_per_hour
FROM readings
WINDOW w AS (PARTITION BY url ORDER BY parsed_at, record_id)
