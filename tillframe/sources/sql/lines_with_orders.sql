SELECT line_id, order_id, product_id, quantity, unit_price, discount_pct, order_date, status
FROM order_lines LEFT JOIN customer_orders USING (order_id)
