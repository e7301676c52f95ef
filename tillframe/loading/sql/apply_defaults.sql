-- uses: cells
SELECT row_no, target_table, column_name,
       CASE WHEN NOT given THEN 'default' WHEN raw_value IS NULL THEN 'explicit_null'
            WHEN bad_type THEN 'unreadable' ELSE 'given' END AS origin,
       stored_value
FROM cells
WHERE default_value IS NOT NULL
