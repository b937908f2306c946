-- The distinct hashtags of each current post.
WITH pieces AS (SELECT url, string_split(content, '#') AS piece FROM {{current_posts}})
SELECT DISTINCT url, lower(regexp_extract(piece[i], '^[\pL\pN_]+')) AS tag
FROM (SELECT *, generate_subscripts(piece, 1) AS i FROM pieces)
WHERE i > 1 AND tag <> '' AND NOT regexp_matches(piece[i - 1], '[\pL\pN_]$')
