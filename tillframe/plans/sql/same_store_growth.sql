-- uses: sales
WITH years AS (
    SELECT store_id, region, opened_on <= DATE '2024-01-01' AS established,
           sum(CASE year(order_date) WHEN 2024 THEN net ELSE 0 END) AS base,
           sum(CASE year(order_date) WHEN 2025 THEN net ELSE 0 END) AS target
    FROM stores LEFT JOIN sales USING (store_id)
    GROUP BY ALL
)
SELECT region, count(*) FILTER (established) AS established_stores,
       count(*) FILTER (NOT established) AS new_stores,
       sum(if(established, base, 0))::DECIMAL(38,2) AS base_revenue,
       sum(if(established, target, 0))::DECIMAL(38,2) AS target_revenue,
       (100 * sum(if(established, target - base, 0)) / nullif(sum(if(established, base, 0)), 0))
           ::DECIMAL(38,9)::DECIMAL(38,2) AS growth_pct,
       sum(if(established, 0, target - base))::DECIMAL(38,2) AS new_store_change
FROM years
GROUP BY region
