-- Every two products that share a basket, with the baskets that hold both and each.
-- uses: basket_contents
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM basket_contents)
SELECT a.product_id AS product_a, b.product_id AS product_b, a.n AS n_a, b.n AS n_b,
       count(*) AS baskets
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL
