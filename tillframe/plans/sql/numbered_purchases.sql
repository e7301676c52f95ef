-- Purchases with their place in the customer's history and the dates around them.
-- uses: purchases
SELECT *, row_number() OVER history AS purchase_no,
       first(order_date) OVER history AS first_date,
       lag(order_date) OVER history AS previous_date,
       lead(order_date) OVER history AS next_date,
       lead(order_id) OVER history AS next_order_id
FROM purchases
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)
