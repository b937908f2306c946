WITH tags AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS tag_posts FROM {{post_hashtags}}
), mentions AS (
    SELECT *, count(*) OVER (PARTITION BY keyword_id) AS keyword_posts FROM {{keyword_mentions}}
), pairs AS (
    SELECT keyword_id, tag, count(*) AS joint_posts, tag_posts, keyword_posts,
           count(*) * (SELECT count(DISTINCT url) FROM post_records) / (tag_posts * keyword_posts) AS lift
    FROM tags JOIN mentions USING (url)
    GROUP BY keyword_id, tag, tag_posts, keyword_posts
    HAVING count(*) >= 2
)
SELECT keyword_id,
       (row_number() OVER (PARTITION BY keyword_id ORDER BY lift DESC, joint_posts DESC, tag))::INT AS place,
       tag, joint_posts, tag_posts, keyword_posts, lift
FROM pairs
QUALIFY place <= 10
