SELECT batch_id, count(*) AS total_posts,
       coalesce(sum(likes), 0)::BIGINT AS total_likes,
       coalesce(sum(comments), 0)::BIGINT AS total_comments,
       coalesce(sum(reposts), 0)::BIGINT AS total_reposts,
       round_even(total_likes / total_posts * 10, 0) / 10 AS avg_likes,
       round_even(total_comments / total_posts * 10, 0) / 10 AS avg_comments,
       round_even((total_likes + total_comments + total_reposts) / total_posts * 10, 0) / 10 AS avg_engagement
FROM (SELECT DISTINCT * FROM post_records)
GROUP BY batch_id
