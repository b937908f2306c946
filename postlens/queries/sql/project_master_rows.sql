SELECT DISTINCT record_id, writer, url, title, author, content,
       if(writer = 'campaign', coalesce(likes, 0), likes) AS likes,
       if(writer = 'campaign', coalesce(comments, 0), comments) AS comments,
       date_published,
       '[' || coalesce(array_to_string(
           list_transform(images, lambda image: coalesce(to_json(image)::VARCHAR, 'null')), ', '), '')
           || ']' AS images,
       if(writer = 'campaign', NULL, shared_url) AS shared_url,
       if(writer = 'campaign', NULL, description) AS description,
       if(writer = 'campaign', NULL, source_file) AS source_file,
       if(writer = 'folder', len(raw_jsonld) > 0, NULL) AS raw_jsonld_present,
       if(writer = 'campaign', coalesce(reposts, 0), NULL) AS reposts,
       if(writer = 'campaign', fetched_url, NULL) AS fetched_url
FROM post_records
WHERE writer IN ('keyword', 'folder', 'campaign')
