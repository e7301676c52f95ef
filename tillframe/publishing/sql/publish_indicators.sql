-- What the first run on an empty target reports.
-- uses: category_growth repurchase_interval high_margin_low_volume campaign_effectiveness
SELECT indicator, 'created' AS action, row_count
FROM (VALUES
    ('category_growth', (SELECT count(*) FROM category_growth)),
    ('repurchase_interval', (SELECT count(*) FROM repurchase_interval)),
    ('high_margin_low_volume', (SELECT count(*) FROM high_margin_low_volume)),
    ('campaign_effectiveness', (SELECT count(*) FROM campaign_effectiveness))
) AS published (indicator, row_count)
