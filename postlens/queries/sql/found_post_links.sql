-- The distinct post addresses among the hits of each answer.
SELECT DISTINCT response_id, query_text, requested_at, link
FROM {{scan_search_hits}} JOIN search_responses USING (response_id, query_text)
WHERE contains(link, 'social.example') AND regexp_matches(link, '/posts/|/feed/update/|/activity[:/]')
