SELECT row_no, coalesce(iso_text, date_published) AS iso_text, local_date, published_utc
FROM post_master LEFT JOIN {{usable_dates}} USING (date_published)
