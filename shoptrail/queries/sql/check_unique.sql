WITH events AS $silver_events
SELECT 'product_attributes' AS check_name, product_id::VARCHAR AS value,
       count(DISTINCT (category_code, brand)) AS n_records
FROM events GROUP BY product_id HAVING n_records > 1
UNION ALL
SELECT 'session_owner', user_session, count(DISTINCT user_id) AS n_records
FROM events WHERE user_session IS NOT NULL GROUP BY user_session HAVING n_records > 1
