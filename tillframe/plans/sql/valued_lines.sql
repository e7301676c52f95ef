-- Every order line with its exact net value.
SELECT *, quantity::DECIMAL(20,0) * unit_price * (100 - discount_pct) * 0.01 AS net
FROM order_lines
