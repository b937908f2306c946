SELECT url, threshold, record_id, parsed_at AS reached_at,
       coalesce(likes, 0) + coalesce(comments, 0) + coalesce(reposts, 0) AS engagement
FROM (SELECT *, unnest([100, 1000, 10000])::BIGINT AS threshold FROM post_records)
WHERE url IS NOT NULL AND engagement >= threshold
QUALIFY row_number() OVER (PARTITION BY url, threshold ORDER BY parsed_at, record_id) = 1
