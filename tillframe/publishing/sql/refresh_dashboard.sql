-- uses: monthly_revenue top_stores channel_sales category_margin order_status_mix segment_ticket
-- uses: regional_sales customer_growth store_performance yearly_sales_trend category_growth
-- uses: repurchase_interval high_margin_low_volume campaign_effectiveness
SELECT * FROM (VALUES
    ('monthly_revenue', 1, 1, (SELECT count(*) FROM monthly_revenue)),
    ('top_stores', 2, 1, (SELECT count(*) FROM top_stores)),
    ('channel_sales', 3, 1, (SELECT count(*) FROM channel_sales)),
    ('category_margin', 4, 1, (SELECT count(*) FROM category_margin)),
    ('order_status_mix', 5, 1, (SELECT count(*) FROM order_status_mix)),
    ('segment_ticket', 6, 1, (SELECT count(*) FROM segment_ticket)),
    ('regional_sales', 7, 2, (SELECT count(*) FROM regional_sales)),
    ('customer_growth', 8, 2, (SELECT count(*) FROM customer_growth)),
    ('store_performance', 9, 2, (SELECT count(*) FROM store_performance)),
    ('yearly_sales_trend', 10, 2, (SELECT count(*) FROM yearly_sales_trend)),
    ('category_growth', 11, 2, (SELECT count(*) FROM category_growth)),
    ('repurchase_interval', 12, 2, (SELECT count(*) FROM repurchase_interval)),
    ('high_margin_low_volume', 13, 2, (SELECT count(*) FROM high_margin_low_volume)),
    ('campaign_effectiveness', 14, 2, (SELECT count(*) FROM campaign_effectiveness))
) AS published (indicator, indicator_no, tab, row_count)
