-- uses: sold_lines
WITH figures AS (
    SELECT supplier_id, unit_cost,
           (SELECT sum(net) FROM sold_lines WHERE product_id = p.product_id) AS net,
           (SELECT sum(quantity) FROM sold_lines WHERE product_id = p.product_id) AS units,
           (SELECT sum(refund_amount) FROM product_returns WHERE product_id = p.product_id) AS back,
           (SELECT count(*) FROM inventory WHERE product_id = p.product_id AND on_hand < min_stock)
               AS low
    FROM products p
)
SELECT supplier_id, count(*) AS products, count(*) - count(units) AS unsold_products,
       coalesce(sum(net), 0)::DECIMAL(38,2) AS revenue,
       coalesce(sum(net - units::DECIMAL(20,0) * unit_cost), 0)::DECIMAL(38,2) AS profit,
       coalesce(sum(back), 0) AS refunds, sum(low)::BIGINT AS low_stock_rows
FROM figures
GROUP BY supplier_id
