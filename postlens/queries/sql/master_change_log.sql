WITH stored AS (
    FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM post_master)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
), merged AS (
    FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no, last_record_id))::VARCHAR FROM {{upsert_master}})
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
)
SELECT row_no, column_name,
       CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'erased' ELSE 'changed' END
           AS change_kind,
       old_value, new_value
FROM stored JOIN merged USING (row_no, column_name)
WHERE old_value IS DISTINCT FROM new_value
