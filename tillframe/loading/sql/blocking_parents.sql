-- uses: screened_inserts
WITH RECURSIVE attempts AS (
    SELECT full_key AS parent, verdict, row_no AS attempt FROM screened_inserts
    QUALIFY row_number() OVER (
        PARTITION BY full_key ORDER BY verdict != 'accepted', verdict != 'foreign_key', row_no) = 1
), missing AS (
    SELECT row_no, parent, coalesce(verdict, 'never_sent') AS cause, attempt
    FROM (SELECT row_no, unnest(parents) AS parent FROM screened_inserts WHERE verdict = 'foreign_key')
    LEFT JOIN attempts USING (parent)
    WHERE cause != 'accepted'
), reached AS (
    FROM missing
    UNION
    SELECT r.row_no, m.parent, m.cause, m.attempt FROM reached r JOIN missing m ON m.row_no = r.attempt
)
SELECT split_part(parent, '/', 1) AS parent_table, split_part(parent, '/', 2)::BIGINT AS parent_id,
       cause, count(DISTINCT row_no) AS blocked_inserts
FROM reached
WHERE cause != 'foreign_key'
GROUP BY ALL
