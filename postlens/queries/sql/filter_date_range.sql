WITH judged AS (
    SELECT campaign_id, row_no, local_date,
           coalesce(local_date < start_date, false) OR coalesce(local_date > end_date, false) AS rejected,
           coalesce(likes, 0) + coalesce(comments, 0) + coalesce(reposts, 0) AS amount
    FROM campaigns
    LEFT JOIN (FROM post_master LEFT JOIN {{usable_dates}} USING (date_published)) ON true
)
SELECT campaign_id,
       count(local_date) FILTER (NOT rejected) AS dated_rows,
       count(row_no) - count(local_date) AS undated_rows,
       count(*) FILTER (rejected) AS rejected_rows,
       coalesce(sum(amount) FILTER (NOT rejected), 0)::BIGINT AS engagement
FROM judged
GROUP BY campaign_id
