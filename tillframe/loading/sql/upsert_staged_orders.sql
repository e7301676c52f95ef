-- uses: inspected_inserts
SELECT key_1 AS order_id, stored['customer_id']::BIGINT AS customer_id,
       stored['employee_id']::BIGINT AS employee_id, stored['store_id']::BIGINT AS store_id,
       stored['order_date']::DATE AS order_date, stored['status'] AS status,
       stored['channel'] AS channel, row_no
FROM inspected_inserts
WHERE target_table = 'customer_orders' AND len(faults) = 0 AND key_1 IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY key_1)
