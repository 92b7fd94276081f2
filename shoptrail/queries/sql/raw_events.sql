-- The nine event columns of the log, with times as UTC wall-clock values.
SELECT make_timestamp(epoch_us(event_time)) AS event_time, event_type, product_id, category_id,
       category_code, brand, price, user_id, user_session
FROM bronze_events_raw
