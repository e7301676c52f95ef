-- uses: campaign_reach
SELECT campaign_id, campaign_type, channel, contacts AS reached, responses AS responded,
       (100 * responses / nullif(contacts, 0))::DECIMAL(38,9)::DECIMAL(38,2) AS response_rate_pct,
       (budget / nullif(responses, 0))::DECIMAL(38,9)::DECIMAL(38,2) AS cost_per_response
FROM campaign_reach
