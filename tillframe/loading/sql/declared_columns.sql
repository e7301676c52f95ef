-- All columns of the thirteen tables with their types, their part in the key and their parents.
SELECT *,
       CASE column_name WHEN 'active' THEN 'true' WHEN 'discount_pct' THEN '0.00'
                        WHEN 'responded' THEN 'false' END AS default_value,
       try_cast(regexp_extract(data_type, 'string\((\d+)\)', 1) AS INT) AS max_length
FROM (VALUES
    ('stores', 'store_id', 'bigint', 'serial', NULL),
    ('stores', 'name', 'string(100)', NULL, NULL),
    ('stores', 'city', 'string(100)', NULL, NULL),
    ('stores', 'region', 'string(50)', NULL, NULL),
    ('stores', 'opened_on', 'date', NULL, NULL),
    ('customers', 'customer_id', 'bigint', 'serial', NULL),
    ('customers', 'name', 'string(150)', NULL, NULL),
    ('customers', 'segment', 'string(20)', NULL, NULL),
    ('customers', 'city', 'string(100)', NULL, NULL),
    ('customers', 'registered_on', 'date', NULL, NULL),
    ('employees', 'employee_id', 'bigint', 'serial', NULL),
    ('employees', 'name', 'string(150)', NULL, NULL),
    ('employees', 'job_title', 'string(100)', NULL, NULL),
    ('employees', 'store_id', 'bigint', NULL, 'stores'),
    ('employees', 'salary', 'decimal(10,2)', NULL, NULL),
    ('employees', 'hired_on', 'date', NULL, NULL),
    ('employees', 'active', 'boolean', NULL, NULL),
    ('categories', 'category_id', 'bigint', 'serial', NULL),
    ('categories', 'name', 'string(100)', NULL, NULL),
    ('categories', 'department', 'string(100)', NULL, NULL),
    ('suppliers', 'supplier_id', 'bigint', 'serial', NULL),
    ('suppliers', 'name', 'string(150)', NULL, NULL),
    ('suppliers', 'country', 'string(100)', NULL, NULL),
    ('suppliers', 'lead_time_days', 'int', NULL, NULL),
    ('suppliers', 'rating', 'decimal(3,1)', NULL, NULL),
    ('products', 'product_id', 'bigint', 'serial', NULL),
    ('products', 'name', 'string(150)', NULL, NULL),
    ('products', 'category_id', 'bigint', NULL, 'categories'),
    ('products', 'supplier_id', 'bigint', NULL, 'suppliers'),
    ('products', 'unit_cost', 'decimal(10,2)', NULL, NULL),
    ('products', 'list_price', 'decimal(10,2)', NULL, NULL),
    ('customer_orders', 'order_id', 'bigint', 'serial', NULL),
    ('customer_orders', 'customer_id', 'bigint', NULL, 'customers'),
    ('customer_orders', 'employee_id', 'bigint', NULL, 'employees'),
    ('customer_orders', 'store_id', 'bigint', NULL, 'stores'),
    ('customer_orders', 'order_date', 'date', NULL, NULL),
    ('customer_orders', 'status', 'string(20)', NULL, NULL),
    ('customer_orders', 'channel', 'string(20)', NULL, NULL),
    ('order_lines', 'line_id', 'bigint', 'serial', NULL),
    ('order_lines', 'order_id', 'bigint', NULL, 'customer_orders'),
    ('order_lines', 'product_id', 'bigint', NULL, 'products'),
    ('order_lines', 'quantity', 'int', NULL, NULL),
    ('order_lines', 'unit_price', 'decimal(10,2)', NULL, NULL),
    ('order_lines', 'discount_pct', 'decimal(5,2)', NULL, NULL),
    ('payments', 'payment_id', 'bigint', 'serial', NULL),
    ('payments', 'order_id', 'bigint', NULL, 'customer_orders'),
    ('payments', 'method', 'string(20)', NULL, NULL),
    ('payments', 'amount', 'decimal(10,2)', NULL, NULL),
    ('payments', 'paid_on', 'date', NULL, NULL),
    ('inventory', 'product_id', 'bigint', 'key_1', 'products'),
    ('inventory', 'store_id', 'bigint', 'key_2', 'stores'),
    ('inventory', 'on_hand', 'int', NULL, NULL),
    ('inventory', 'min_stock', 'int', NULL, NULL),
    ('inventory', 'last_restocked_on', 'date', NULL, NULL),
    ('product_returns', 'return_id', 'bigint', 'serial', NULL),
    ('product_returns', 'order_id', 'bigint', NULL, 'customer_orders'),
    ('product_returns', 'product_id', 'bigint', NULL, 'products'),
    ('product_returns', 'returned_on', 'date', NULL, NULL),
    ('product_returns', 'reason', 'string(50)', NULL, NULL),
    ('product_returns', 'refund_amount', 'decimal(10,2)', NULL, NULL),
    ('campaigns', 'campaign_id', 'bigint', 'serial', NULL),
    ('campaigns', 'name', 'string(150)', NULL, NULL),
    ('campaigns', 'campaign_type', 'string(50)', NULL, NULL),
    ('campaigns', 'starts_on', 'date', NULL, NULL),
    ('campaigns', 'ends_on', 'date', NULL, NULL),
    ('campaigns', 'budget', 'decimal(12,2)', NULL, NULL),
    ('campaigns', 'channel', 'string(20)', NULL, NULL),
    ('campaign_contacts', 'campaign_id', 'bigint', 'key_1', 'campaigns'),
    ('campaign_contacts', 'customer_id', 'bigint', 'key_2', 'customers'),
    ('campaign_contacts', 'responded', 'boolean', NULL, NULL)
) AS declared (target_table, column_name, data_type, key_role, parent_table)
