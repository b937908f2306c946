SELECT DISTINCT run_id, coalesce(top_n, 10) AS top_n, keyword, unnest(['primary', 'backfill']) AS origin,
       'site:social.example/' || unnest(['posts', 'feed/update']) || ' "' || keyword || '"' AS query_text
FROM (SELECT run_id, top_n, unnest(keywords) AS keyword FROM keyword_runs)
WHERE keyword IS NOT NULL
