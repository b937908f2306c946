WITH patches AS (
    SELECT r.url,
           last(r ORDER BY parsed_at, record_id) AS post,
           last(r ORDER BY parsed_at, record_id) FILTER (writer <> 'campaign') AS page,
           last(r ORDER BY parsed_at, record_id) FILTER (writer = 'folder') AS saved,
           last(r ORDER BY parsed_at, record_id) FILTER (writer = 'campaign') AS fetched
    FROM {{project_master_rows}} AS r
    JOIN (SELECT DISTINCT record_id, parsed_at FROM post_records) USING (record_id)
    GROUP BY r.url, if(r.url IS NULL, record_id, NULL)
), stored AS (
    SELECT *, if(row_no = min(row_no) OVER (PARTITION BY url), url, NULL) AS open_url FROM post_master
)
SELECT row_no, post.record_id AS last_record_id,
       if(post IS NULL, s.url, post.url) AS url,
       if(post IS NULL, s.title, post.title) AS title,
       if(post IS NULL, s.author, post.author) AS author,
       if(post IS NULL, s.content, post.content) AS content,
       if(post IS NULL, s.likes, post.likes) AS likes,
       if(post IS NULL, s.comments, post.comments) AS comments,
       if(post IS NULL, s.date_published, post.date_published) AS date_published,
       if(post IS NULL, s.images, post.images) AS images,
       if(page IS NULL, s.shared_url, page.shared_url) AS shared_url,
       if(page IS NULL, s.description, page.description) AS description,
       if(page IS NULL, s.source_file, page.source_file) AS source_file,
       if(saved IS NULL, s.raw_jsonld_present, saved.raw_jsonld_present) AS raw_jsonld_present,
       if(fetched IS NULL, s.reposts, fetched.reposts) AS reposts,
       if(fetched IS NULL, s.fetched_url, fetched.fetched_url) AS fetched_url
FROM stored AS s FULL JOIN patches ON patches.url = s.open_url
