-- uses: basket_contents
WITH RECURSIVE threshold AS (
    SELECT greatest(5, count(DISTINCT order_id) / 1000) AS n FROM basket_contents
), held (order_id, items) AS (
    SELECT DISTINCT order_id, []::BIGINT[] FROM basket_contents
    UNION ALL
    SELECT order_id, list_append(items, product_id)
    FROM held JOIN basket_contents USING (order_id)
    WHERE len(items) = 0 OR product_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, product_id) >= (SELECT n FROM threshold)
)
SELECT array_to_string(items, ',') AS product_ids, len(items)::INT AS set_size, count(*) AS baskets
FROM held
WHERE len(items) > 0
GROUP BY items
