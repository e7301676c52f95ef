-- uses: product_pairs
SELECT product_a, product_b, baskets,
       baskets / n_a AS confidence_a_to_b, baskets / n_b AS confidence_b_to_a,
       baskets / n_a * (SELECT count(DISTINCT order_id) FROM basket_contents) / n_b AS lift
FROM product_pairs
WHERE baskets >= 5
