-- uses: sold_lines catalogue
WITH years AS (
    SELECT product_id, category,
           sum(quantity) FILTER (year(order_date) = 2024) AS u0,
           sum(quantity) FILTER (year(order_date) = 2025) AS u1,
           sum(net) FILTER (year(order_date) = 2024) AS r0,
           sum(net) FILTER (year(order_date) = 2025) AS r1,
           ((u1 - u0)::DOUBLE * r0 / u0)::DECIMAL(38,9)::DECIMAL(38,2) AS volume
    FROM sold_lines JOIN catalogue USING (product_id)
    WHERE year(order_date) IN (2024, 2025)
    GROUP BY product_id, category
)
SELECT category, coalesce(sum(volume), 0) AS volume_effect,
       coalesce(sum(r1 - r0 - volume), 0)::DECIMAL(38,2) AS price_effect,
       coalesce(sum(r1) FILTER (r0 IS NULL), 0)::DECIMAL(38,2) AS added_effect,
       coalesce(sum(-r0) FILTER (r1 IS NULL), 0)::DECIMAL(38,2) AS dropped_effect,
       (coalesce(sum(r1), 0) - coalesce(sum(r0), 0))::DECIMAL(38,2) AS revenue_change
FROM years
GROUP BY category
