SELECT run_id, url, (row_number() OVER (PARTITION BY run_id ORDER BY url))::INT AS seq
FROM (SELECT DISTINCT run_id, link AS url FROM {{backfill_keyword_hits}} WHERE origin = 'primary' AND is_post)
