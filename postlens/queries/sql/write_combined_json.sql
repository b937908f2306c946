SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY parsed_at, record_id) AS seq,
       record_id, url, title, content, likes, comments, reposts, date_published, images,
       len(raw_jsonld)::INT AS jsonld_values
FROM (SELECT DISTINCT * FROM post_records)
