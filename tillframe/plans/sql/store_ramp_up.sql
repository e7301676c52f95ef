-- uses: sales today
WITH ages AS (
    SELECT store_id, opened_on,
           unnest(range(date_diff('month', opened_on, (SELECT day FROM today)) + 1))::INT AS age
    FROM stores
    WHERE opened_on > DATE '2024-01-01'
)
SELECT a.store_id, (date_trunc('month', opened_on) + to_months(age))::DATE AS month,
       age AS months_open,
       coalesce(sum(net) FILTER (date_diff('month', opened_on, order_date) = age), 0)::DECIMAL(38,2)
           AS revenue,
       coalesce(sum(net), 0)::DECIMAL(38,2) AS cumulative_revenue
FROM ages a
LEFT JOIN sales s
    ON s.store_id = a.store_id AND date_diff('month', opened_on, order_date) BETWEEN 0 AND age
GROUP BY a.store_id, opened_on, age
