SELECT company_id,
       (row_number() OVER (PARTITION BY company_id ORDER BY engagement DESC, url))::INT AS place,
       url, title, author, engagement
FROM {{match_companies}} JOIN {{current_posts}} USING (url)
QUALIFY place <= 10
