SELECT keyword_id, company_id, count(*) AS posts, sum(post.engagement)::BIGINT AS engagement,
       avg(post.engagement) AS avg_engagement,
       (rank() OVER (PARTITION BY keyword_id ORDER BY sum(post.engagement) DESC))::INT AS company_rank
FROM {{current_posts}} AS post
JOIN {{keyword_mentions}} USING (url)
JOIN {{match_companies}} USING (url)
GROUP BY keyword_id, company_id
