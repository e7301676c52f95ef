-- Recency, number and value of the sales of each customer who has one.
-- uses: sales today
SELECT customer_id, ((SELECT day FROM today) - max(order_date))::INT AS recency_days,
       count(*) AS orders, sum(net) AS revenue
FROM sales
GROUP BY customer_id
