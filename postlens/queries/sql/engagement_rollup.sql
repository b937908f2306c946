WITH posts AS (
    SELECT coalesce(strftime(published_utc, '%Y-%m'), 'undated') AS period, post_type AS format,
           author_type AS voice, author_key, facts.engagement AS amount
    FROM {{post_facts}} AS facts JOIN {{current_posts}} USING (url)
)
SELECT coalesce(period, 'all') AS publish_month, coalesce(format, 'all') AS post_type,
       coalesce(voice, 'all') AS author_type, count(*) AS posts, count(DISTINCT author_key) AS authors,
       sum(amount)::BIGINT AS engagement, avg(amount) AS avg_engagement, max(amount) AS max_engagement
FROM posts
GROUP BY CUBE (period, format, voice)
HAVING count(*) > 0
