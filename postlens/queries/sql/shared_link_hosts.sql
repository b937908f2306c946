WITH links AS (
    SELECT regexp_replace(regexp_extract(lower(shared_url), '^https?://([^/?#:]*)', 1), '^www\.', '') AS host,
           shared_url, count(*) AS shares, sum(engagement) AS total
    FROM {{current_posts}}
    GROUP BY ALL
)
SELECT host, sum(shares)::BIGINT AS posts, count(*) AS links, sum(total)::BIGINT AS engagement,
       first(shared_url ORDER BY shares DESC, shared_url) AS top_link
FROM links
WHERE host <> ''
GROUP BY host
