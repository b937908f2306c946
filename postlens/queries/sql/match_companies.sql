WITH posts AS {{current_posts}}, objects AS {{stored_objects}}, clues (url, rule, kind, text) AS (
    SELECT url, 1, 'name', author FROM posts
    UNION ALL SELECT url, 2, 'name', if(json_type(byline, '$') = 'VARCHAR', byline ->> '$', NULL) FROM objects
    UNION ALL SELECT url, 2, 'name', byline ->> 'name' FROM objects
    UNION ALL SELECT url, 2, 'slug', coalesce(nullif(byline ->> 'url', ''), byline ->> 'sameAs') FROM objects
    UNION ALL SELECT url, 3, 'slug', url FROM posts
    UNION ALL SELECT url, 4, 'name', coalesce(nullif(content, ''), description) FROM posts
), terms (company_id, kind, text) AS (
    SELECT company_id, 'name', company_name FROM tracked_companies
    UNION ALL SELECT company_id, 'slug', slug FROM tracked_companies
)
SELECT url, company_id, min(rule) AS match_rule
FROM (SELECT *, nullif(lower(trim(regexp_replace(text, '[\s\v\x1c-\x1f\x85\pZ]+', ' ', 'g'))), '') AS clue FROM clues)
JOIN (SELECT *, nullif(lower(trim(regexp_replace(text, '[\s\v\x1c-\x1f\x85\pZ]+', ' ', 'g'))), '') AS term FROM terms)
    USING (kind)
WHERE if(rule = 4, starts_with(clue, term), contains(clue, term))
GROUP BY url, company_id
