-- uses: inspected_inserts
SELECT row_no, target_table, key_1, key_2,
       count(*) OVER same_key AS occurrences, min(row_no) OVER same_key AS first_row_no
FROM inspected_inserts
WHERE key_1 IS NOT NULL
  AND (key_2 IS NOT NULL OR target_table NOT IN ('inventory', 'campaign_contacts'))
WINDOW same_key AS (PARTITION BY target_table, key_1, key_2)
QUALIFY occurrences > 1
