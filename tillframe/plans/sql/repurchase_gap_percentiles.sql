-- uses: numbered_purchases
WITH waits AS (
    SELECT customer_id, (order_date - previous_date)::DOUBLE AS days
    FROM numbered_purchases
    WHERE purchase_no > 1
)
SELECT segment, count(*) AS gaps,
       quantile_cont(days, 0.25) AS p25_days, quantile_cont(days, 0.5) AS p50_days,
       quantile_cont(days, 0.75) AS p75_days, quantile_cont(days, 0.9) AS p90_days
FROM waits JOIN customers USING (customer_id)
GROUP BY segment
