SELECT row_number() OVER in_time_order AS event_sk, user_id, product_id,
       replace(event_date::VARCHAR, '-', '')::INT AS date_id,
       event_type, price, is_view, is_cart, is_purchase, user_session, event_time
FROM $silver_events
WINDOW in_time_order AS (ORDER BY event_time, user_id, product_id, event_type, price, user_session NULLS LAST)
