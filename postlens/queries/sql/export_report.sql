SELECT nullif(url, '') AS url, nullif(title, '') AS title, nullif(author, '') AS author,
       published_utc AS date_published, coalesce(likes, 0) AS likes, coalesce(comments, 0) AS comments,
       coalesce(reposts, 0) AS reposts, engagement
FROM {{current_posts}} LEFT JOIN {{usable_dates}} USING (date_published)
