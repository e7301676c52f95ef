-- uses: sold_lines today
WITH recent AS (
    SELECT product_id, store_id, sum(quantity) AS units
    FROM sold_lines
    WHERE (SELECT day FROM today) - order_date < 90
    GROUP BY ALL
)
SELECT product_id, store_id, on_hand, coalesce(units, 0)::BIGINT AS units_90d,
       (90 * on_hand::BIGINT / units)::DECIMAL(38,9)::DECIMAL(38,1) AS days_of_cover,
       greatest(min_stock - on_hand, 0) AS shortfall,
       ((SELECT day FROM today) - last_restocked_on)::INT AS days_since_restock
FROM inventory LEFT JOIN recent USING (product_id, store_id)
