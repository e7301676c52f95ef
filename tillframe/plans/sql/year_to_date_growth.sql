-- uses: sold_lines catalogue today
WITH periods AS (
    SELECT region, category,
           sum(net) FILTER (year(order_date) = (SELECT year(day) FROM today)) AS now,
           sum(net) FILTER (year(order_date) = (SELECT year(day) - 1 FROM today)) AS earlier
    FROM sold_lines JOIN stores USING (store_id) JOIN catalogue USING (product_id)
    WHERE strftime(order_date, '%m%d') <= (SELECT strftime(day, '%m%d') FROM today)
    GROUP BY ALL
)
SELECT region, category, coalesce(now, 0)::DECIMAL(38,2) AS current_revenue,
       coalesce(earlier, 0)::DECIMAL(38,2) AS prior_revenue,
       (100 * (now - earlier) / nullif(earlier, 0))::DECIMAL(38,9)::DECIMAL(38,2) AS growth_pct
FROM periods
WHERE coalesce(now, earlier) IS NOT NULL
