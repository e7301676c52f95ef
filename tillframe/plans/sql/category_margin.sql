-- uses: sold_lines catalogue
WITH totals AS (
    SELECT category, sum(net) AS net, sum(quantity::DECIMAL(20,0) * unit_cost) AS cost
    FROM sold_lines JOIN catalogue USING (product_id)
    GROUP BY ALL
)
SELECT category, net::DECIMAL(38,2) AS revenue, cost, (net - cost)::DECIMAL(38,2) AS profit,
       (100 * (net - cost) / nullif(net, 0))::DECIMAL(38,9)::DECIMAL(38,2) AS margin_pct
FROM totals
