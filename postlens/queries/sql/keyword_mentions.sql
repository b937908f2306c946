-- The current posts that mention each tracked keyword.
SELECT DISTINCT url, keyword_id
FROM (SELECT url, nullif(lower(trim(regexp_replace(text, '[\s\v\x1c-\x1f\x85\pZ]+', ' ', 'g'))), '') AS wording
      FROM (SELECT url, unnest([title, content, description]) AS text FROM {{current_posts}}))
JOIN (SELECT keyword_id, nullif(lower(trim(regexp_replace(keyword, '[\s\v\x1c-\x1f\x85\pZ]+', ' ', 'g'))), '') AS phrase
      FROM tracked_keywords) ON contains(wording, phrase)
