-- uses: sold_lines catalogue
WITH volumes AS (
    SELECT product_id, category_id, margin, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM catalogue LEFT JOIN order_lines USING (product_id)
    GROUP BY ALL
), candidates AS (
    SELECT * FROM volumes
    QUALIFY margin >= (median(margin::DOUBLE) OVER ())::DECIMAL(38,3)
        AND units <= median(units) OVER ()
), favourites AS (
    SELECT customer_id, category_id
    FROM sold_lines JOIN products USING (product_id)
    GROUP BY customer_id, category_id
    QUALIFY
        row_number() OVER (PARTITION BY customer_id ORDER BY sum(quantity) DESC, category_id) = 1
)
SELECT customer_id, category_id, product_id, margin AS margin_pct
FROM favourites JOIN candidates USING (category_id)
ANTI JOIN sold_lines USING (customer_id, product_id)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY margin DESC, product_id) = 1
