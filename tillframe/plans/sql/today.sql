-- The latest date of any order.
SELECT max(order_date) AS day FROM customer_orders
