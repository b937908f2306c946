WITH boxes AS (
    SELECT campaign_id, unnest(['keyword', 'company', 'url', 'filter_name', 'slug']) AS kind,
           unnest([keywords_text, companies_text, urls_text, names_text, slugs_text]) AS text
    FROM campaigns
), lists AS (
    SELECT *, if(kind IN ('filter_name', 'slug'), string_split(text, ','),
                 regexp_split_to_array(text, '[\n\r\v\f\x1c-\x1e\x85\x{2028}\x{2029}]')) AS items
    FROM boxes
), items AS (
    SELECT campaign_id, kind, generate_subscripts(items, 1) AS place,
           regexp_replace(unnest(items), '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g') AS term
    FROM lists
)
SELECT campaign_id, kind,
       (row_number() OVER (PARTITION BY campaign_id, kind ORDER BY place))::INT AS pos, term
FROM items
WHERE term <> ''
