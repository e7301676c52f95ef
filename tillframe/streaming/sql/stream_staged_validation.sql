-- uses: inspected_inserts
SELECT row_no, sent_at, target_table, coalesce(faults[1], 'sound') AS outcome FROM inspected_inserts
