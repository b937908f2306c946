WITH answers AS (
    SELECT response_id, query_text,
           if(json_valid(body), body, NULL) -> '$.organic_results[*]' AS items,
           row_number() OVER (PARTITION BY query_text ORDER BY requested_at DESC, response_id DESC) = 1
               AS is_current
    FROM (SELECT DISTINCT * FROM search_responses WHERE http_status = 200)
), items AS (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1)::INT AS rank FROM answers
)
SELECT response_id, rank, query_text,
       nullif(if(json_type(item, '$.link') = 'VARCHAR', item ->> '$.link', NULL), '') AS link,
       nullif(if(json_type(item, '$.formattedUrl') = 'VARCHAR', item ->> '$.formattedUrl', NULL), '') AS formatted_url,
       is_current
FROM items
WHERE coalesce(link, formatted_url) IS NOT NULL
