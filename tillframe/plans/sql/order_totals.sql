-- uses: valued_lines
SELECT order_id, order_date, status, count(line_id) AS lines,
       count(DISTINCT product_id) AS products, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity::DECIMAL(20,0) * unit_price), 0) AS gross_amount,
       gross_amount - coalesce(sum(net), 0) AS discount_amount,
       coalesce(sum(net), 0) AS net_amount
FROM customer_orders LEFT JOIN valued_lines USING (order_id)
GROUP BY order_id, order_date, status
