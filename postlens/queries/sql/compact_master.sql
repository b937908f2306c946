SELECT min(m.row_no) AS row_no, activity_id, first(url ORDER BY m.row_no) AS url, count(*) AS merged_rows,
       first(title ORDER BY m.row_no) FILTER (title <> '') AS title,
       first(author ORDER BY m.row_no) FILTER (author <> '') AS author,
       first(date_published ORDER BY m.row_no) FILTER (date_published <> '') AS date_published,
       max(likes) AS likes, max(comments) AS comments, max(reposts) AS reposts
FROM (SELECT *, nullif(regexp_extract(url, 'activity[-:/](\d+)', 1), '') AS activity_id FROM post_master) AS m
GROUP BY activity_id, if(activity_id IS NULL, m.row_no, NULL)
