-- uses: inspected_inserts
WITH tried AS (
    SELECT table_name, row_no, faults,
           unnest(['shape', 'type', 'length', 'not_null', 'domain', 'range', 'dates']) AS rule
    FROM inspected_inserts
)
SELECT table_name, rule, count(*) AS rows_checked,
       count(*) FILTER (list_contains(faults, rule)) AS violations,
       min(row_no) FILTER (list_contains(faults, rule)) AS first_row_no
FROM tried
GROUP BY ALL
