-- uses: cells
SELECT row_no, column_name, target_table, number AS stored_value FROM cells WHERE bad_range
