-- uses: inspected_inserts
SELECT row_no, key_1 AS campaign_id,
       stored['starts_on']::DATE AS starts_on, stored['ends_on']::DATE AS ends_on,
       (starts_on - ends_on)::INT AS days_reversed
FROM inspected_inserts
WHERE list_contains(faults, 'dates')
