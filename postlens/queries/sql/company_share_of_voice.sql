WITH monthly AS (
    SELECT company_id, date_trunc('month', published_utc)::DATE AS month_start, sector,
           count(*) AS posts, sum(engagement)::BIGINT AS engagement
    FROM {{match_companies}}
    JOIN {{current_posts}} USING (url)
    JOIN {{usable_dates}} USING (date_published)
    JOIN tracked_companies USING (company_id)
    GROUP BY ALL
)
SELECT this.*,
       this.engagement / nullif(sum(this.engagement) OVER (PARTITION BY this.sector, this.month_start), 0)
           AS sector_share,
       coalesce(earlier.engagement, 0) AS previous_engagement
FROM monthly AS this
LEFT JOIN monthly AS earlier
    ON earlier.company_id = this.company_id AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
