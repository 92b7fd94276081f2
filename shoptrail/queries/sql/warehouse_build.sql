WITH events AS $silver_events,
sizes(table_name, layer, row_count) AS (
    SELECT 'bronze_events_raw', 'bronze', count(*) FROM bronze_events_raw
    UNION ALL SELECT 'silver_events', 'silver', count(*) FROM events
    UNION ALL SELECT 'silver_products', 'silver', count(DISTINCT product_id) FROM events
    UNION ALL SELECT 'silver_users', 'silver', count(DISTINCT user_id) FROM events
    UNION ALL SELECT 'dim_date', 'gold', count(*) FROM $calendar_keys
    UNION ALL SELECT 'dim_product', 'gold', count(DISTINCT product_id) FROM events
    UNION ALL SELECT unnest(['dim_user', 'customer_features']), 'gold', count(DISTINCT user_id) FROM events
    UNION ALL SELECT 'fact_events', 'gold', count(*) FROM events
    UNION ALL SELECT 'fact_purchases', 'gold', count(*) FROM events WHERE is_purchase = 1
)
SELECT table_name, layer, row_count, (count(*) FILTER (NOT passed))::INT AS rules_failed
FROM sizes JOIN $quality_report USING (table_name)
GROUP BY ALL
