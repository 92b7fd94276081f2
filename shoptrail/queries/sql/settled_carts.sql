-- The outcome of each distinct cart in a relation named events.
SELECT cart.user_id, cart.product_id, cart.event_time AS carted_at,
       min(bought.event_time) AS purchased_at, purchased_at IS NULL AS abandoned
FROM events AS cart
LEFT JOIN (FROM events WHERE event_type = 'purchase') AS bought
  ON bought.user_id = cart.user_id AND bought.product_id = cart.product_id
 AND bought.event_time BETWEEN cart.event_time AND cart.event_time + INTERVAL 1 HOUR
WHERE cart.event_type = 'cart'
GROUP BY 1, 2, 3
