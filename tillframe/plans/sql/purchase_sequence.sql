-- uses: numbered_purchases
SELECT order_id, customer_id, order_date, purchase_no,
       (order_date - previous_date)::INT AS days_since_previous,
       (order_date - first_date)::INT AS days_since_first
FROM numbered_purchases
