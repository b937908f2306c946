WITH RECURSIVE links AS (
    SELECT unnest([fetched_url, url]) AS address, unnest([url, fetched_url]) AS other
    FROM (SELECT fetched_url, url FROM post_records UNION SELECT fetched_url, url FROM post_master)
    WHERE contains(url, 'social.example') AND regexp_matches(url, '/posts/|/feed/update/|/activity[:/]')
      AND contains(fetched_url, 'social.example') AND regexp_matches(fetched_url, '/posts/|/feed/update/|/activity[:/]')
), reachable AS (
    SELECT address, address AS reached FROM links
    UNION
    SELECT reachable.address, links.other FROM reachable JOIN links ON links.address = reachable.reached
)
SELECT address, min(reached) AS group_url, count(DISTINCT reached) AS group_size
FROM reachable
GROUP BY address
