-- Category growth over the staged inserts that a load accepts.
-- uses: screened_inserts
WITH accepted AS (SELECT * FROM screened_inserts WHERE verdict = 'accepted'),
sold AS (
    SELECT c.stored['name'] AS category, left(o.stored['order_date'], 4) AS order_year,
           l.stored['quantity']::DECIMAL(20,0) * l.stored['unit_price']::DECIMAL(10,2)
               * (100 - l.stored['discount_pct']::DECIMAL(5,2)) * 0.01 AS net
    FROM accepted l
    JOIN accepted o ON o.full_key = 'customer_orders/' || l.stored['order_id']
    JOIN accepted p ON p.full_key = 'products/' || l.stored['product_id']
    JOIN accepted c ON c.full_key = 'categories/' || p.stored['category_id']
    WHERE l.target_table = 'order_lines' AND o.stored['status'] = 'completed'
), years AS (
    SELECT category, sum(net) FILTER (order_year = '2024') AS base,
           sum(net) FILTER (order_year = '2025') AS target
    FROM sold
    GROUP BY category
)
SELECT category, coalesce(base, 0)::DECIMAL(38,2) AS base_revenue,
       coalesce(target, 0)::DECIMAL(38,2) AS target_revenue,
       (coalesce(target, 0) - coalesce(base, 0))::DECIMAL(38,2) AS revenue_change,
       (100 * (target - base) / nullif(base, 0))::DECIMAL(38,9)::DECIMAL(38,2) AS growth_pct
FROM years
WHERE coalesce(base, target) IS NOT NULL
