-- uses: screened_inserts
SELECT row_no, target_table, assigned_id, verdict FROM screened_inserts
