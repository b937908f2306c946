SELECT author_key, sum(uses)::BIGINT AS posts, count(*) AS spellings,
       first(author ORDER BY uses DESC, author) AS usual_spelling
FROM (SELECT author_key, author, count(*) AS uses FROM {{current_posts}} GROUP BY ALL)
WHERE author_key IS NOT NULL
GROUP BY author_key
