WITH RECURSIVE posts AS {{current_posts}}, cascades AS (
    SELECT url, url AS root_url, 0 AS depth, engagement
    FROM posts
    WHERE shared_url IS NULL OR shared_url NOT IN (SELECT url FROM posts)
    UNION ALL
    SELECT posts.url, root_url, depth + 1, posts.engagement
    FROM posts JOIN cascades ON posts.shared_url = cascades.url
), totals AS (
    SELECT url, root_url, depth, count(*) OVER w AS cascade_posts,
           (sum(engagement) OVER w)::BIGINT AS cascade_engagement
    FROM cascades
    WINDOW w AS (PARTITION BY root_url)
)
SELECT url, root_url, depth, cascade_posts, cascade_engagement
FROM posts LEFT JOIN totals USING (url)
