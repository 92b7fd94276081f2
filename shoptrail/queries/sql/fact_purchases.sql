SELECT rank() OVER (ORDER BY event_sk) AS purchase_sk, user_id, product_id, date_id,
       price AS purchase_price, user_session, event_time AS purchased_at
FROM $fact_events
WHERE is_purchase = 1
