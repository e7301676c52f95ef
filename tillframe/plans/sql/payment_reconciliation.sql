-- uses: valued_lines
WITH sides AS (
    SELECT order_id, status,
           (SELECT coalesce(sum(net), 0) FROM valued_lines WHERE order_id = o.order_id)
               ::DECIMAL(38,2) AS net_amount,
           count(payment_id) AS payments, coalesce(sum(amount), 0) AS paid
    FROM customer_orders o LEFT JOIN payments USING (order_id)
    GROUP BY o.order_id, status
)
SELECT *, net_amount - paid AS balance,
       CASE WHEN balance = 0 THEN 'settled' WHEN payments = 0 THEN 'unpaid'
            WHEN balance > 0 THEN 'underpaid' ELSE 'overpaid' END AS outcome
FROM sides
