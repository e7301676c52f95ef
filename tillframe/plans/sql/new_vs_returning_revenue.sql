-- uses: numbered_purchases sales
WITH valued AS (
    SELECT p.order_date, p.channel, purchase_no > 1 AS again, coalesce(net, 0) AS net
    FROM numbered_purchases p LEFT JOIN sales USING (order_id)
)
SELECT date_trunc('month', order_date)::DATE AS month, channel,
       count(*) FILTER (NOT again) AS first_orders, count(*) FILTER (again) AS repeat_orders,
       sum(if(again, 0, net))::DECIMAL(38,2) AS first_revenue,
       sum(if(again, net, 0))::DECIMAL(38,2) AS repeat_revenue,
       (100 * sum(if(again, net, 0)) / nullif(sum(net), 0))::DECIMAL(38,9)::DECIMAL(38,2)
           AS repeat_share_pct
FROM valued
GROUP BY ALL
