-- uses: cells
SELECT row_no, column_name, target_table, raw_value, stored_value
FROM cells
WHERE max_length IS NULL AND raw_value IS NOT NULL
