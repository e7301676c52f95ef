-- uses: inspected_inserts
WITH declared AS (
    SELECT target_table, list(column_name ORDER BY place) AS names
    FROM (SELECT *, row_number() OVER () AS place FROM declared_columns)
    GROUP BY ALL
), observed AS (
    SELECT target_table, key_1, key_2, row_no, sent_at, names,
           [stored[name] FOR name IN names] AS now
    FROM inspected_inserts JOIN declared USING (target_table)
    WHERE len(faults) = 0 AND key_1 IS NOT NULL
), compared AS (
    SELECT *, lag(now) OVER (PARTITION BY target_table, key_1, key_2 ORDER BY sent_at, row_no) AS was
    FROM observed
)
SELECT target_table, key_1, key_2, row_number() OVER versions AS version_no, row_no,
       sent_at AS valid_from, lead(sent_at) OVER versions AS valid_to,
       if(was IS NULL, NULL, array_to_string(
           [name FOR name, i IN names IF now[i] IS DISTINCT FROM was[i]], ',')) AS changed_columns
FROM compared
WHERE now IS DISTINCT FROM was
WINDOW versions AS (PARTITION BY target_table, key_1, key_2 ORDER BY sent_at, row_no)
