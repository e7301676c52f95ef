-- uses: sold_lines
WITH totals AS (
    SELECT store_id, year(order_date)::INT AS order_year, product_id,
           sum(quantity)::BIGINT AS units, sum(net) AS net
    FROM sold_lines
    GROUP BY ALL
)
SELECT store_id, order_year,
       (row_number() OVER (store_year ORDER BY net DESC, product_id))::INT AS product_rank,
       product_id, units, net::DECIMAL(38,2) AS revenue,
       (100 * net / nullif(sum(net) OVER store_year, 0))::DECIMAL(38,9)::DECIMAL(38,2) AS share_pct
FROM totals
WINDOW store_year AS (PARTITION BY store_id, order_year)
QUALIFY product_rank <= 10
