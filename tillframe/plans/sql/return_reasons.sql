-- uses: catalogue
SELECT department, channel, reason, count(*) AS return_count, sum(refund_amount) AS refunded,
       (100 * count(*) / sum(count(*)) OVER (PARTITION BY department, channel))
           ::DECIMAL(38,9)::DECIMAL(38,2) AS share_pct,
       avg(returned_on - order_date)::DECIMAL(38,9)::DECIMAL(38,1) AS avg_days
FROM product_returns JOIN customer_orders USING (order_id) JOIN catalogue USING (product_id)
GROUP BY department, channel, reason
