WITH alike (table_name, ids) AS (
    SELECT 'customer_orders', list(order_id) FROM customer_orders
    GROUP BY customer_id, employee_id, store_id, order_date, status, channel
    UNION ALL
    SELECT 'order_lines', list(line_id) FROM order_lines
    GROUP BY order_id, product_id, quantity, unit_price, discount_pct
    UNION ALL
    SELECT 'payments', list(payment_id) FROM payments
    GROUP BY order_id, method, amount, paid_on
    UNION ALL
    SELECT 'product_returns', list(return_id) FROM product_returns
    GROUP BY order_id, product_id, returned_on, reason, refund_amount
), members AS (
    SELECT table_name, unnest(ids) AS row_id, first_id, group_size
    FROM (SELECT *, list_min(ids) AS first_id, len(ids) AS group_size FROM alike)
)
SELECT * FROM members WHERE row_id > first_id
