-- uses: numbered_purchases
WITH active AS (
    SELECT date_trunc('month', first_date)::DATE AS cohort_month,
           date_diff('month', first_date, order_date)::INT AS months_since,
           count(DISTINCT customer_id) AS n
    FROM numbered_purchases
    GROUP BY ALL
)
SELECT cohort_month, later.months_since, cohort.n AS cohort_size, later.n AS active_customers,
       (100 * later.n / cohort.n)::DECIMAL(38,9)::DECIMAL(38,2) AS retention_pct
FROM active later JOIN active cohort USING (cohort_month)
WHERE cohort.months_since = 0
