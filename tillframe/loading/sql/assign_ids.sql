-- uses: cells
SELECT row_no, target_table,
       row_number() OVER (PARTITION BY target_table ORDER BY row_no) AS assigned_id
FROM cells
WHERE key_role = 'serial' AND NOT given
