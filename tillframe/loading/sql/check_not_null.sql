-- uses: cells
SELECT row_no, column_name, target_table, if(given, 'explicit_null', 'omitted') AS cause
FROM cells
WHERE bad_null
