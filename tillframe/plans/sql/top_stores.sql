-- uses: sales
SELECT store_id, name AS store, count(*) AS orders, sum(net)::DECIMAL(38,2) AS revenue
FROM sales JOIN stores USING (store_id)
GROUP BY store_id, name
ORDER BY sum(net) DESC, store_id
LIMIT 10
