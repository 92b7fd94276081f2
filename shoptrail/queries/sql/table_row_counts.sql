SELECT 'bronze_events_raw' AS table_name, count(*) AS row_count, count(DISTINCT user_id) AS users FROM bronze_events_raw
UNION ALL SELECT 'event_feed', count(*), count(DISTINCT user_id) FROM event_feed
UNION ALL SELECT 'buyer_labels', count(*), count(DISTINCT user_id) FROM buyer_labels
UNION ALL SELECT 'user_vectors', count(*), count(DISTINCT user_id) FROM user_vectors
UNION ALL SELECT 'product_vectors', count(*), NULL FROM product_vectors
UNION ALL SELECT 'user_lookups', count(*), count(DISTINCT user_id) FROM user_lookups
UNION ALL SELECT 'report_filters', count(*), NULL FROM report_filters
