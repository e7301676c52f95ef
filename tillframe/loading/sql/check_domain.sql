-- uses: cells
SELECT row_no, column_name, target_table, raw_value FROM cells WHERE bad_domain
