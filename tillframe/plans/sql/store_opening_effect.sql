-- uses: sales
WITH around AS (
    SELECT t.store_id, net, order_date >= opened_on AS is_open, s.store_id = t.store_id AS is_own,
           lower(trim(s.city, ' ')) = lower(trim(t.city, ' ')) AS is_resident
    FROM stores t
    LEFT JOIN (FROM sales JOIN customers USING (customer_id)) s
        ON order_date BETWEEN opened_on - 91 AND opened_on + 90
    WHERE opened_on - 91 >= (SELECT min(order_date) FROM customer_orders)
      AND opened_on + 90 <= (SELECT max(order_date) FROM customer_orders)
), totals AS (
    SELECT store_id, coalesce(sum(net) FILTER (is_resident AND NOT is_open), 0) AS earlier,
           coalesce(sum(net) FILTER (is_resident AND is_open), 0) AS later,
           coalesce(sum(net) FILTER (is_resident AND is_open AND is_own), 0) AS own,
           (earlier::DOUBLE * coalesce(sum(net) FILTER (NOT is_resident AND is_open), 0)
               / nullif(sum(net) FILTER (NOT is_resident AND NOT is_open), 0))::DECIMAL(38,8)
               AS expected
    FROM around
    GROUP BY store_id
)
SELECT store_id, earlier::DECIMAL(38,2) AS before_revenue, later::DECIMAL(38,2) AS after_revenue,
       own::DECIMAL(38,2) AS own_revenue, expected::DECIMAL(38,2) AS expected_revenue,
       (later - expected)::DECIMAL(38,2) AS net_effect,
       (own - later + expected)::DECIMAL(38,2) AS drawn_revenue
FROM totals
