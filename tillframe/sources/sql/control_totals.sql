WITH totals (table_name, row_count, key_sum, decimal_sum) AS (
    SELECT 'stores', count(*), sum(store_id), 0 FROM stores
    UNION ALL SELECT 'categories', count(*), sum(category_id), 0 FROM categories
    UNION ALL SELECT 'campaigns', count(*), sum(campaign_id), sum(budget) FROM campaigns
    UNION ALL SELECT 'customers', count(*), sum(customer_id), 0 FROM customers
    UNION ALL
    SELECT 'products', count(*), sum(product_id), sum(unit_cost + list_price) FROM products
    UNION ALL SELECT 'customer_orders', count(*), sum(order_id), 0 FROM customer_orders
    UNION ALL
    SELECT 'order_lines', count(*), sum(line_id), sum(unit_price + discount_pct) FROM order_lines
    UNION ALL SELECT 'payments', count(*), sum(payment_id), sum(amount) FROM payments
    UNION ALL
    SELECT 'product_returns', count(*), sum(return_id), sum(refund_amount) FROM product_returns
    UNION ALL SELECT 'inventory', count(*), sum(product_id), 0 FROM inventory
    UNION ALL SELECT 'campaign_contacts', count(*), sum(campaign_id), 0 FROM campaign_contacts
)
SELECT table_name, row_count, coalesce(key_sum, 0)::DECIMAL(38,0) AS key_sum,
       coalesce(decimal_sum, 0)::DECIMAL(38,2) AS decimal_sum
FROM totals
