-- uses: sales
WITH residents AS (SELECT customer_id, lower(trim(city, ' ')) AS city FROM customers)
SELECT city, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (net IS NOT NULL) AS buyers,
       coalesce(sum(net), 0)::DECIMAL(38,2) AS revenue,
       coalesce(sum(net) FILTER (channel = 'online'), 0)::DECIMAL(38,2) AS online_revenue,
       (rank() OVER (ORDER BY coalesce(sum(net), 0) DESC))::INT AS city_rank
FROM residents LEFT JOIN sales USING (customer_id)
WHERE city NOT IN (SELECT lower(trim(city, ' ')) FROM stores)
GROUP BY city
