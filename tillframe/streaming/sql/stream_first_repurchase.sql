-- uses: numbered_purchases
SELECT customer_id, order_id AS first_order_id, first_date, next_order_id AS second_order_id,
       next_date AS second_date, (next_date - first_date)::INT AS gap_days
FROM numbered_purchases
WHERE purchase_no = 1
