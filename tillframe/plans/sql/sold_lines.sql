-- The lines of completed orders, with the order's columns.
-- uses: valued_lines purchases
SELECT * FROM valued_lines JOIN purchases USING (order_id)
