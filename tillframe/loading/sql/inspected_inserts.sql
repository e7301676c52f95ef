-- Each insert with its stored values by column, its key, its parents and its row faults in order.
-- uses: cells
WITH gathered AS (
    SELECT row_no, map(list(column_name), list(stored_value)) AS stored,
           bool_or(key_role = 'serial' AND NOT given) AS omits_key,
           (max(stored_value) FILTER (key_role IN ('serial', 'key_1')))::BIGINT AS key_1,
           (max(stored_value) FILTER (key_role = 'key_2'))::BIGINT AS key_2,
           list(parent_table || '/' || stored_value) FILTER (parent_table IS NOT NULL) AS parents,
           [if(bool_or(bad_type), 'type', NULL), if(bool_or(bad_length), 'length', NULL),
            if(bool_or(bad_null), 'not_null', NULL), if(bool_or(bad_domain), 'domain', NULL),
            if(bool_or(bad_range), 'range', NULL),
            if(stored['ends_on'] < stored['starts_on'], 'dates', NULL)] AS found
    FROM cells
    GROUP BY row_no
)
SELECT *, if(well_formed, [fault FOR fault IN found IF fault IS NOT NULL], ['shape']) AS faults
FROM inserts LEFT JOIN gathered USING (row_no)
