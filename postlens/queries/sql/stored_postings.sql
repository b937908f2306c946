-- The first stored object of each current post that describes a post.
SELECT *
FROM {{stored_objects}}
WHERE list_has_any(json_keys(thing), ['articleBody', 'interactionStatistic'])
   OR regexp_matches(type_text, 'SocialMediaPosting|VideoObject')
QUALIFY row_number() OVER (PARTITION BY url ORDER BY pos) = 1
