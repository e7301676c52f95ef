-- Completed orders that have lines, with their net value.
-- uses: sold_lines
SELECT order_id, customer_id, employee_id, store_id, order_date, channel, sum(net) AS net
FROM sold_lines
GROUP BY ALL
