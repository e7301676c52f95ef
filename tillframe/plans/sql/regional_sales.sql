-- uses: sales
SELECT region, count(DISTINCT store_id) AS stores, count(DISTINCT customer_id) AS customers,
       count(*) AS orders, sum(net)::DECIMAL(38,2) AS revenue,
       (100 * sum(net) / nullif((SELECT sum(net) FROM sales), 0))::DECIMAL(38,9)::DECIMAL(38,2)
           AS revenue_share_pct
FROM sales JOIN stores USING (store_id)
GROUP BY region
