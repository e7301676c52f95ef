-- uses: sales
WITH staff AS (
    SELECT e.store_id, employee_id, name AS employee, salary, count(order_id) AS orders,
           coalesce(sum(net), 0) AS net
    FROM employees e LEFT JOIN sales USING (employee_id)
    GROUP BY ALL
), both_levels AS (
    FROM staff
    UNION ALL
    SELECT store_id, NULL, NULL, coalesce(sum(salary), 0), coalesce(sum(orders), 0),
           coalesce(sum(net), 0)
    FROM stores LEFT JOIN staff USING (store_id)
    GROUP BY store_id
)
SELECT store_id, employee_id, employee, salary::DECIMAL(38,2) AS salary, orders::BIGINT AS orders,
       net::DECIMAL(38,2) AS revenue,
       (net / nullif(salary, 0))::DECIMAL(38,9)::DECIMAL(38,4) AS revenue_per_salary
FROM both_levels
