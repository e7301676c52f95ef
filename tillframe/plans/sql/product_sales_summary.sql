-- uses: valued_lines purchases catalogue
SELECT product_id, product, category, margin AS margin_pct,
       coalesce(sum(quantity), 0)::BIGINT AS units_ordered,
       coalesce(sum(quantity) FILTER (status IS NOT NULL), 0)::BIGINT AS units_sold,
       coalesce(sum(net) FILTER (status IS NOT NULL), 0)::DECIMAL(38,2) AS revenue,
       max(order_date) AS last_sold_on
FROM catalogue LEFT JOIN valued_lines USING (product_id) LEFT JOIN purchases USING (order_id)
GROUP BY ALL
