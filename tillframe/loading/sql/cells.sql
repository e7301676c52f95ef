-- One row per well-formed insert and declared column: what was sent, what is stored, what is wrong.
-- uses: inserts
WITH offered AS (
    SELECT row_no, d.*, list_contains(column_names, column_name) AS given,
           column_values[list_position(column_names, column_name)] AS raw_value,
           trim(raw_value, ' ') AS bare,
           try_cast(bare AS DECIMAL(38,1)) AS tenths, try_cast(bare AS DECIMAL(38,2)) AS cents
    FROM inserts JOIN declared_columns d USING (target_table)
    WHERE well_formed
), converted AS (
    SELECT *, CASE
        WHEN NOT given THEN default_value
        WHEN max_length IS NOT NULL THEN raw_value
        WHEN data_type = 'boolean' THEN CASE
            WHEN lower(bare) IN ('true', 't', 'yes', 'y', 'on', '1') THEN 'true'
            WHEN lower(bare) IN ('false', 'f', 'no', 'n', 'off', '0') THEN 'false' END
        WHEN data_type = 'date' THEN CASE
            WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d') AND bare >= '0001'
            THEN try_cast(bare AS DATE)::VARCHAR END
        WHEN data_type IN ('bigint', 'int') AND contains(bare, '.') THEN NULL
        WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)') THEN CASE data_type
            WHEN 'bigint' THEN try_cast(bare AS BIGINT)::VARCHAR
            WHEN 'int' THEN try_cast(bare AS INT)::VARCHAR
            WHEN 'decimal(3,1)' THEN try_cast(tenths AS DECIMAL(3,1))::VARCHAR
            WHEN 'decimal(5,2)' THEN try_cast(cents AS DECIMAL(5,2))::VARCHAR
            WHEN 'decimal(10,2)' THEN try_cast(cents AS DECIMAL(10,2))::VARCHAR
            WHEN 'decimal(12,2)' THEN try_cast(cents AS DECIMAL(12,2))::VARCHAR
        END
    END AS stored_value
    FROM offered
)
SELECT *, try_cast(stored_value AS DECIMAL(12,2)) AS number,
       raw_value IS NOT NULL AND stored_value IS NULL AS bad_type,
       length(stored_value) > max_length AS bad_length,
       raw_value IS NULL AND column_name != 'last_restocked_on'
           AND (given OR (default_value IS NULL AND key_role IS DISTINCT FROM 'serial'))
           AS bad_null,
       NOT list_contains(CASE target_table || '.' || column_name
           WHEN 'customers.segment' THEN ['vip', 'regular', 'new']
           WHEN 'customer_orders.status' THEN ['pending', 'completed', 'cancelled', 'returned']
           WHEN 'customer_orders.channel' THEN ['store', 'online']
           WHEN 'payments.method' THEN ['cash', 'card', 'transfer']
           WHEN 'product_returns.reason'
               THEN ['defective', 'wrong_item', 'not_as_expected', 'transit_damage', 'other']
           WHEN 'campaigns.campaign_type' THEN ['email', 'social', 'sms', 'direct_discount']
           WHEN 'campaigns.channel' THEN ['store', 'online', 'both']
       END, stored_value) AS bad_domain,
       CASE WHEN column_name IN ('on_hand', 'min_stock') THEN number < 0
            WHEN column_name = 'rating' THEN number NOT BETWEEN 1 AND 5
            WHEN column_name = 'discount_pct' THEN number NOT BETWEEN 0 AND 100
            WHEN data_type = 'int' OR data_type LIKE 'decimal%' THEN number <= 0
       END AS bad_range
FROM converted
