-- Products with the name and department of their category.
SELECT p.* EXCLUDE (name), p.name AS product, c.name AS category, c.department,
       (100 * (list_price - unit_cost) / list_price)::DECIMAL(38,9)::DECIMAL(38,2) AS margin
FROM products p JOIN categories c USING (category_id)
