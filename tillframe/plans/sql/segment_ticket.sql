-- uses: sales
SELECT segment, count(*) AS orders, sum(net)::DECIMAL(38,2) AS revenue,
       (sum(net) / count(*))::DECIMAL(38,9)::DECIMAL(38,2) AS avg_ticket
FROM sales JOIN customers USING (customer_id)
GROUP BY segment
