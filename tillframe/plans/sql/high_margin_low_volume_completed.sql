-- uses: sold_lines catalogue
WITH sold AS (
    SELECT product_id, sum(quantity) AS units, sum(net) AS net FROM sold_lines GROUP BY ALL
)
SELECT product, category, margin AS margin_pct, coalesce(units, 0)::BIGINT AS units_sold,
       coalesce(net, 0)::DECIMAL(38,2) AS revenue,
       (median(margin::DOUBLE) OVER ())::DECIMAL(38,3)::DECIMAL(38,2) AS median_margin_pct,
       (median(units_sold) OVER ())::DECIMAL(38,1) AS median_units
FROM catalogue LEFT JOIN sold USING (product_id)
QUALIFY margin >= (median(margin::DOUBLE) OVER ())::DECIMAL(38,3) AND units_sold <= median_units
