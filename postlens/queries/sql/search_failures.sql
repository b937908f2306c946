SELECT DISTINCT response_id, query_text, requested_at, http_status,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN json_type(if(json_valid(body), body, 'null')) <> 'OBJECT' THEN 'unreadable' END AS reason
FROM search_responses
WHERE reason IS NOT NULL
