WITH threads AS (
    SELECT url, thing -> '$.comment[*]' AS items FROM {{stored_postings}}
), said AS (
    SELECT url, unnest(items) AS item, generate_subscripts(items, 1)::INT AS comment_pos FROM threads
), fields AS (
    SELECT url, comment_pos,
           coalesce(nullif(if(json_type(item, '$.author.name') = 'VARCHAR', item ->> '$.author.name', NULL), ''),
                    nullif(if(json_type(item, '$.creator.name') = 'VARCHAR', item ->> '$.creator.name', NULL), '')) AS commenter,
           if(json_type(item, '$.text') = 'VARCHAR', item ->> '$.text', NULL) AS comment_text,
           regexp_extract(item ->> 'datePublished',
                          '^(\d{4}-\d\d-\d\d)(?:([T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|([+-])(\d\d:\d\d))?)?$',
                          ['ymd', 'clock', 'sign', 'zone']) AS stamp,
           item -> '$.interactionStatistic.userInteractionCount' AS counter
    FROM said
    WHERE json_type(item) = 'OBJECT'
)
SELECT url, comment_pos, commenter, comment_text,
       try_cast(stamp.ymd || stamp.clock AS TIMESTAMP)
           + if(stamp.sign = '-', 1, -1) * (lpad(stamp.zone, 5, '00:00') || ':00')::INTERVAL AS commented_utc,
       try_cast(regexp_extract(counter::VARCHAR, '^-?\d+$') AS BIGINT) AS comment_likes,
       date_diff('microsecond', published_utc, commented_utc) / 1e6 AS delay_seconds,
       coalesce(nullif(lower(trim(regexp_replace(commenter, '[\s\v\x1c-\x1f\x85\pZ]+', ' ', 'g'))), '') = author_key,
                false) AS by_author
FROM fields
JOIN {{current_posts}} USING (url)
LEFT JOIN {{usable_dates}} USING (date_published)
