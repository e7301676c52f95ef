-- uses: sold_lines catalogue
SELECT year(order_date)::INT AS order_year, region, channel, department,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       sum(quantity)::BIGINT AS units, sum(net)::DECIMAL(38,2) AS revenue
FROM sold_lines JOIN stores USING (store_id) JOIN catalogue USING (product_id)
GROUP BY CUBE (order_year, region, channel, department)
HAVING count(*) > 0
