WITH dated (rule, row_id, event_date, earliest_date) AS (
    SELECT 'order_before_registration', order_id, order_date, registered_on
    FROM customer_orders JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'order_before_opening', order_id, order_date, opened_on
    FROM customer_orders JOIN stores USING (store_id)
    UNION ALL
    SELECT 'payment_before_order', payment_id, paid_on, order_date
    FROM payments JOIN customer_orders USING (order_id)
    UNION ALL
    SELECT 'return_before_order', return_id, returned_on, order_date
    FROM product_returns JOIN customer_orders USING (order_id)
)
SELECT *, (earliest_date - event_date)::INT AS days_early
FROM dated
WHERE event_date < earliest_date
