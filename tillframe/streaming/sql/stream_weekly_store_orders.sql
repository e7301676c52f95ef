SELECT store_id, date_trunc('week', order_date)::DATE AS week_start, count(*) AS orders,
       count(*) FILTER (status = 'pending') AS pending,
       count(*) FILTER (status = 'completed') AS completed,
       count(*) FILTER (status = 'cancelled') AS cancelled,
       count(*) FILTER (status = 'returned') AS returned
FROM customer_orders
GROUP BY ALL
