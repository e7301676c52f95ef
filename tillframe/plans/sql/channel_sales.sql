-- uses: sales
SELECT channel, count(*) AS orders, sum(net)::DECIMAL(38,2) AS revenue,
       (100 * sum(net) / nullif((SELECT sum(net) FROM sales), 0))::DECIMAL(38,9)::DECIMAL(38,2)
           AS revenue_share_pct
FROM sales
GROUP BY channel
