-- Each insert with its key and verdict.
-- Three passes drop orphans, as no chain of parents is longer.
-- uses: inspected_inserts assign_ids
WITH keyed AS (
    SELECT row_no, i.target_table, assigned_id, faults[1] AS fault, parents, stored,
           coalesce(key_1, assigned_id) AS id, concat_ws('/', i.target_table, id, key_2) AS full_key
    FROM inspected_inserts i LEFT JOIN assign_ids USING (row_no)
), sound AS (SELECT * FROM keyed WHERE fault IS NULL),
links AS (SELECT row_no, unnest(parents) AS full_key FROM sound),
pass_1 AS (FROM sound ANTI JOIN (FROM links ANTI JOIN sound USING (full_key)) USING (row_no)),
pass_2 AS (FROM sound ANTI JOIN (FROM links ANTI JOIN pass_1 USING (full_key)) USING (row_no)),
pass_3 AS (FROM sound ANTI JOIN (FROM links ANTI JOIN pass_2 USING (full_key)) USING (row_no))
SELECT *,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN row_no NOT IN (SELECT row_no FROM pass_3) THEN 'foreign_key'
            WHEN row_no NOT IN (SELECT min(row_no) FROM pass_3 GROUP BY full_key) THEN 'primary_key'
            ELSE 'accepted' END AS verdict
FROM keyed
