-- uses: cells
SELECT row_no, column_name, target_table, max_length, length(raw_value)::INT AS actual_length
FROM cells
WHERE bad_length
