SELECT status, count(*) AS orders,
       (100 * count(*) / sum(count(*)) OVER ())::DECIMAL(38,9)::DECIMAL(38,2) AS share_pct
FROM customer_orders
GROUP BY status
