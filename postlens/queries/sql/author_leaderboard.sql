WITH authors AS (
    SELECT date_trunc('month', published_utc)::DATE AS month_start, author_key, count(*) AS posts,
           sum(engagement)::BIGINT AS total, median(engagement)::DOUBLE AS median_engagement,
           first(url ORDER BY engagement DESC, url) AS best_url
    FROM {{current_posts}} JOIN {{usable_dates}} USING (date_published)
    WHERE author_key IS NOT NULL
    GROUP BY ALL
)
SELECT month_start,
       (row_number() OVER (PARTITION BY month_start ORDER BY total DESC, author_key))::INT AS place,
       author_key, posts, total AS engagement, median_engagement, best_url
FROM authors
QUALIFY place <= 100
