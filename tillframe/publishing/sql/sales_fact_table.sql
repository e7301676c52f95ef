-- uses: sold_lines catalogue
SELECT line_id, order_id, product_id, store_id, customer_id, order_date, channel, region, segment,
       category, department, quantity, net::DECIMAL(38,6) AS revenue,
       (quantity::DECIMAL(20,0) * unit_cost)::DECIMAL(38,2) AS cost
FROM sold_lines
JOIN stores USING (store_id) JOIN customers USING (customer_id) JOIN catalogue USING (product_id)
