-- uses: valued_lines
WITH returned AS (
    SELECT order_id, product_id, count(*) AS return_count, sum(refund_amount) AS refunded
    FROM product_returns
    GROUP BY ALL
), billed AS (
    SELECT order_id, product_id, sum(net)::DECIMAL(38,2) AS charged FROM valued_lines GROUP BY ALL
)
SELECT *, CASE WHEN charged IS NULL THEN 'not_in_order' ELSE 'over_refunded' END AS finding
FROM returned LEFT JOIN billed USING (order_id, product_id)
WHERE charged IS NULL OR refunded > charged
