-- The JSON-LD objects stored with each current post, with their type and byline.
WITH texts AS (
    SELECT url, unnest(raw_jsonld) AS text, generate_subscripts(raw_jsonld, 1) AS pos
    FROM {{current_posts}}
), objects AS (
    SELECT url, pos, CASE WHEN json_valid(text) THEN json(text) END AS thing,
           ['null', '""', '0', '0.0', 'false', '[]', '{}'] AS empties
    FROM texts
)
SELECT url, pos, thing,
       list_filter([thing -> '@type', thing -> 'type'],
                   lambda v: NOT list_contains(empties, v::VARCHAR))[1]::VARCHAR AS type_text,
       list_filter([thing -> 'author', thing -> 'creator', thing -> 'publisher'],
                   lambda v: NOT list_contains(empties, v::VARCHAR))[1] AS byline
FROM objects
WHERE json_type(thing) = 'OBJECT'
