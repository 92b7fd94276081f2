WITH events AS $silver_events, products AS $silver_products, users AS $silver_users, facts AS $fact_events,
checked(table_name, column_name, rules, cells) AS (
    SELECT 'bronze_events_raw', 'user_id', ['not_null'], list(user_id::VARCHAR) FROM bronze_events_raw
    UNION ALL SELECT 'bronze_events_raw', 'product_id', ['not_null'], list(product_id::VARCHAR) FROM bronze_events_raw
    UNION ALL SELECT 'bronze_events_raw', 'event_type', ['accepted_values'], list(event_type) FROM bronze_events_raw
    UNION ALL SELECT 'silver_events', 'event_time', ['not_null'], list(event_time::VARCHAR) FROM events
    UNION ALL SELECT 'silver_events', 'user_id', ['not_null'], list(user_id::VARCHAR) FROM events
    UNION ALL SELECT 'silver_events', 'product_id', ['not_null'], list(product_id::VARCHAR) FROM events
    UNION ALL SELECT 'silver_events', 'price', ['not_null'], list(price::VARCHAR) FROM events
    UNION ALL SELECT 'silver_events', 'event_type', ['accepted_values'], list(event_type) FROM events
    UNION ALL SELECT unnest(['silver_products', 'dim_product']), 'product_id', ['not_null', 'unique'],
                     list(product_id::VARCHAR) FROM products
    UNION ALL SELECT unnest(['silver_users', 'dim_user', 'customer_features']), 'user_id', ['not_null', 'unique'],
                     list(user_id::VARCHAR) FROM users
    UNION ALL SELECT 'dim_date', 'date_id', ['not_null', 'unique'], list(date_id::VARCHAR) FROM $calendar_keys
    UNION ALL SELECT 'fact_events', 'event_sk', ['not_null'], list(event_sk::VARCHAR) FROM facts
    UNION ALL SELECT 'fact_events', 'user_id', ['not_null'], list(user_id::VARCHAR) FROM facts
    UNION ALL SELECT 'fact_events', 'product_id', ['not_null'], list(product_id::VARCHAR) FROM facts
    UNION ALL SELECT 'fact_purchases', 'purchase_sk', ['not_null'], list(purchase_sk::VARCHAR) FROM $fact_purchases
),
tallies AS (
    SELECT table_name, column_name, cell, count(*) AS n
    FROM (SELECT table_name, column_name, unnest(cells) AS cell FROM checked)
    GROUP BY ALL
)
SELECT table_name, column_name, rule,
       coalesce(sum(CASE rule WHEN 'not_null' THEN if(cell IS NULL, n, 0)
                              WHEN 'unique' THEN (cell IS NOT NULL AND n > 1)::INT
                              ELSE (cell NOT IN ('view', 'cart', 'purchase'))::INT END), 0)::BIGINT AS failures,
       failures = 0 AS passed
FROM (SELECT table_name, column_name, unnest(rules) AS rule FROM checked)
LEFT JOIN tallies USING (table_name, column_name)
GROUP BY table_name, column_name, rule
