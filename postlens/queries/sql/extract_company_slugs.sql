WITH paths AS (
    SELECT DISTINCT fetched_url,
           regexp_replace(regexp_extract(fetched_url, '^[^?#]*'), '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*', '') AS path
    FROM page_fetches
), segments AS (
    SELECT fetched_url, regexp_extract_all(path, '[^/]+') AS segment,
           segment[list_position(segment, 'company') + 1] AS follower
    FROM paths
)
SELECT fetched_url, coalesce(follower, segment[-1]) AS slug, follower IS NOT NULL AS from_company_path
FROM segments
