-- Every raw row with its first fault, or null.
SELECT *,
       CASE WHEN user_id IS NULL THEN 'null_user'
            WHEN product_id IS NULL THEN 'null_product'
            WHEN event_time IS NULL THEN 'null_time'
            WHEN (isfinite(price) AND price > 0) IS NOT TRUE THEN 'bad_price'
            WHEN (event_type IN ('view', 'cart', 'purchase')) IS NOT TRUE THEN 'bad_type'
       END AS reason
FROM $raw_events
