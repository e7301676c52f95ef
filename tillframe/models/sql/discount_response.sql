-- uses: sold_lines
WITH points AS (
    SELECT category_id, discount_pct::DOUBLE / 100 AS x, ln(quantity) AS y
    FROM sold_lines JOIN products USING (product_id)
)
SELECT category_id, count(*) AS lines,
       if(min(x) < max(x), covar_pop(x, y) / var_pop(x), NULL) AS slope,
       avg(y) - slope * avg(x) AS intercept,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y) ** 2, NULL) AS r_squared
FROM points
GROUP BY category_id
