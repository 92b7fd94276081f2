SELECT user_id, count(*) AS valid_events, count(*) FILTER (event_type = 'purchase') AS purchases,
       count(DISTINCT product_id) AS products,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM $valid_events
GROUP BY user_id
HAVING valid_events > 1000
