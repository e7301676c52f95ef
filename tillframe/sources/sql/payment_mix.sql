SELECT date_trunc('month', paid_on)::DATE AS month, channel, method, count(*) AS payments,
       count(DISTINCT order_id) AS orders, sum(p.amount) AS amount,
       (100 * sum(p.amount) / sum(sum(p.amount)) OVER (PARTITION BY month, channel))
           ::DECIMAL(38,9)::DECIMAL(38,2) AS share_pct
FROM payments p JOIN customer_orders USING (order_id)
GROUP BY month, channel, method
