-- uses: sales
WITH span AS (
    SELECT min(order_date) AS first_day, max(order_date) AS last_day FROM customer_orders
), grid AS (
    SELECT store_id,
           unnest((SELECT generate_series(first_day, last_day, INTERVAL 1 DAY) FROM span))::DATE
               AS order_date
    FROM stores
), days AS (
    SELECT store_id, order_date, coalesce(sum(net), 0) AS net
    FROM grid LEFT JOIN sales USING (store_id, order_date)
    GROUP BY ALL
)
SELECT store_id, order_date AS sales_date, net::DECIMAL(38,2) AS revenue,
       (sum(net) OVER (history ROWS 6 PRECEDING))::DECIMAL(38,2) AS revenue_7d,
       (sum(net) OVER (history ROWS 27 PRECEDING))::DECIMAL(38,2) AS revenue_28d
FROM days
WINDOW history AS (PARTITION BY store_id ORDER BY order_date)
