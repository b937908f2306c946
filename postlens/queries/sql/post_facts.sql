WITH joined AS (
    SELECT *,
           if(json_type(byline) = 'ARRAY', byline -> 0, byline) AS who,
           who -> '$.interactionStatistic.userInteractionCount' AS audience
    FROM {{current_posts}}
    LEFT JOIN {{stored_postings}} USING (url)
    LEFT JOIN {{usable_dates}} USING (date_published)
)
SELECT url, record_id, author,
       CASE who ->> '@type' WHEN 'Organization' THEN 'organization' WHEN 'Person' THEN 'person'
            ELSE 'unknown' END AS author_type,
       CASE WHEN thing IS NULL THEN 'none' WHEN contains(type_text, 'VideoObject') THEN 'video'
            ELSE 'post' END AS post_type,
       try_cast(regexp_extract(audience::VARCHAR, '^\d+$') AS BIGINT) AS followers,
       published_utc, engagement,
       1000 * engagement::DOUBLE / nullif(followers, 0) AS engagement_per_1000
FROM joined
