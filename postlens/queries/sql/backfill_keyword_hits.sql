SELECT run_id, keyword, origin, rank, link,
       contains(link, 'social.example') AND regexp_matches(link, '/posts/|/feed/update/|/activity[:/]') AS is_post
FROM {{expand_keyword_queries}} JOIN {{scan_search_hits}} USING (query_text)
WHERE is_current AND link IS NOT NULL AND rank <= top_n
QUALIFY origin = 'primary'
     OR rank <= top_n - count(*) FILTER (origin = 'primary') OVER (PARTITION BY run_id, keyword)
