WITH checked AS (
    SELECT *, '[\s\v\x1c-\x1f\x85\pZ]*' AS blank,
           NOT regexp_full_match(coalesce(url, ''), blank) AS has_url,
           NOT regexp_full_match(coalesce(date_published, ''), blank) AS has_date,
           row_no > min(row_no) OVER (PARTITION BY url) AS is_repeat
    FROM post_master LEFT JOIN {{usable_dates}} USING (date_published)
), issues AS (
    SELECT row_no, url, unnest([
        if(NOT has_url, 'missing_url', NULL),
        if(has_url AND is_repeat, 'repeated_url', NULL),
        if(has_url AND NOT (contains(url, 'social.example') AND regexp_matches(url, '/posts/|/feed/update/|/activity[:/]')),
           'not_post_url', NULL),
        if(regexp_full_match(coalesce(author, ''), blank), 'missing_author', NULL),
        if(regexp_full_match(coalesce(content, ''), blank), 'missing_content', NULL),
        if(NOT has_date, 'missing_date', NULL),
        if(has_date AND local_date IS NULL, 'bad_date', NULL),
        if(likes < 0 OR comments < 0 OR reposts < 0, 'negative_count', NULL),
        if(json_type(if(json_valid(images), images, 'null')) <> 'ARRAY', 'bad_images', NULL)
    ]) AS issue
    FROM checked
)
SELECT row_no, issue, url FROM issues WHERE issue IS NOT NULL
