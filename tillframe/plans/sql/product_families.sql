-- uses: product_pairs
WITH RECURSIVE linked AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS partner
    FROM product_pairs
    WHERE baskets >= 3 AND 20 * baskets >= n_a + n_b - baskets
), reached (product_id, origin) AS (
    SELECT product_id, product_id FROM products
    UNION
    SELECT partner, origin FROM reached JOIN linked USING (product_id) WHERE origin < partner
)
SELECT product_id, min(origin) AS family_id,
       count(*) OVER (PARTITION BY min(origin)) AS family_size,
       (SELECT count(*) FROM linked WHERE product_id = r.product_id) AS links
FROM reached r
GROUP BY r.product_id
