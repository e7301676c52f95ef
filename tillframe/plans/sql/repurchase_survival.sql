-- uses: numbered_purchases today
WITH durations AS (
    SELECT segment, next_date IS NOT NULL AS came_back,
           (coalesce(next_date, (SELECT day FROM today)) - order_date)::INT AS days
    FROM numbered_purchases JOIN customers USING (customer_id)
    WHERE purchase_no = 1
), steps AS (
    SELECT segment, days,
           (SELECT count(*) FROM durations WHERE segment = d.segment AND days >= d.days) AS at_risk,
           count(*) AS repurchased
    FROM durations d
    WHERE came_back
    GROUP BY d.segment, d.days
)
SELECT *, product(1 - repurchased / at_risk) OVER (PARTITION BY segment ORDER BY days)
           AS still_waiting
FROM steps
