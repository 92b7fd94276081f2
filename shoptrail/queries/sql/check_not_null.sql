SELECT 'user_id' AS failed_column, * FROM $raw_events WHERE user_id IS NULL
UNION ALL
SELECT 'product_id', * FROM $raw_events WHERE product_id IS NULL
