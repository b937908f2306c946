SELECT company_id, count(url) AS total_posts,
       coalesce(sum(likes), 0)::BIGINT AS total_likes,
       coalesce(sum(comments), 0)::BIGINT AS total_comments,
       coalesce(sum(reposts), 0)::BIGINT AS total_reposts,
       round_even(total_likes / nullif(total_posts, 0) * 10, 0) / 10 AS avg_likes,
       round_even(total_comments / nullif(total_posts, 0) * 10, 0) / 10 AS avg_comments,
       round_even(sum(engagement) / nullif(total_posts, 0) * 10, 0) / 10 AS avg_engagement
FROM tracked_companies
LEFT JOIN {{match_companies}} USING (company_id)
LEFT JOIN {{current_posts}} USING (url)
GROUP BY company_id
