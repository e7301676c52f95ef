-- uses: sold_lines catalogue
SELECT date_trunc('month', order_date)::DATE AS month, category, count(*) AS lines,
       sum(quantity)::BIGINT AS units, sum(net)::DECIMAL(38,2) AS revenue
FROM sold_lines JOIN catalogue USING (product_id)
GROUP BY ALL
