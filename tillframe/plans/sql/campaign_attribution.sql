-- uses: sales
WITH credited AS (
    SELECT campaign_id, net
    FROM sales s JOIN campaign_contacts USING (customer_id) JOIN campaigns c USING (campaign_id)
    WHERE responded AND order_date BETWEEN starts_on AND ends_on
      AND c.channel IN (s.channel, 'both')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY starts_on DESC, campaign_id) = 1
)
SELECT campaign_id, budget, count(net) AS orders, coalesce(sum(net), 0)::DECIMAL(38,2) AS revenue,
       (coalesce(sum(net), 0) / budget)::DECIMAL(38,11)::DECIMAL(38,4) AS revenue_per_budget
FROM campaigns LEFT JOIN credited USING (campaign_id)
GROUP BY campaign_id, budget
