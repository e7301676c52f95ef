-- uses: sold_lines
WITH totals AS (
    SELECT product_id, coalesce(sum(net), 0) AS net
    FROM products LEFT JOIN sold_lines USING (product_id)
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER best AS product_rank, sum(net) OVER best AS so_far,
           sum(net) OVER () AS total
    FROM totals
    WINDOW best AS (ORDER BY net DESC, product_id)
)
SELECT product_id, net::DECIMAL(38,2) AS revenue, product_rank,
       (100 * so_far / nullif(total, 0))::DECIMAL(38,9)::DECIMAL(38,2) AS cumulative_pct,
       CASE WHEN 100 * (so_far - net) < 80 * total THEN 'A'
            WHEN 100 * (so_far - net) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
