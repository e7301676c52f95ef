-- uses: purchases
WITH contacts AS (
    SELECT campaign_id, responded AS answered,
           EXISTS (
               SELECT 1 FROM purchases
               WHERE customer_id = k.customer_id AND order_date BETWEEN starts_on AND ends_on
           ) AS bought
    FROM campaigns LEFT JOIN campaign_contacts k USING (campaign_id)
)
SELECT campaign_id, count(answered) AS reached, count(*) FILTER (answered) AS responded,
       count(*) FILTER (answered AND bought) AS responder_buyers,
       count(*) FILTER (NOT answered AND bought) AS other_buyers,
       (100 * responder_buyers / nullif(responded, 0))::DECIMAL(38,9)::DECIMAL(38,2)
           AS responder_pct,
       (100 * other_buyers / nullif(reached - responded, 0))::DECIMAL(38,9)::DECIMAL(38,2)
           AS other_pct
FROM contacts
GROUP BY campaign_id
