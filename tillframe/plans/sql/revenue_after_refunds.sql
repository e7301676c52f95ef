-- uses: sold_lines catalogue
WITH flows (day, product_id, earned, given_back) AS (
    SELECT order_date, product_id, net, 0 FROM sold_lines
    UNION ALL
    SELECT returned_on, product_id, 0, refund_amount
    FROM product_returns JOIN purchases USING (order_id)
)
SELECT date_trunc('month', day)::DATE AS month, category,
       sum(earned)::DECIMAL(38,2) AS revenue, sum(given_back)::DECIMAL(38,2) AS refunds,
       (sum(earned) - sum(given_back))::DECIMAL(38,2) AS kept_revenue,
       (100 * sum(given_back) / nullif(sum(earned), 0))::DECIMAL(38,9)::DECIMAL(38,2) AS refund_pct
FROM flows JOIN catalogue USING (product_id)
GROUP BY ALL
