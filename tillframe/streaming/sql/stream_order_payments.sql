-- uses: purchases
SELECT o.order_id, payment_id, order_date, amount, (paid_on - order_date)::INT AS days_to_pay
FROM purchases o
LEFT JOIN payments p ON p.order_id = o.order_id AND paid_on BETWEEN order_date AND order_date + 30
