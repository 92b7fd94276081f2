SELECT user_id, min(event_date) AS first_seen_date, max(event_date) AS last_seen_date,
       count(DISTINCT event_date) AS active_days, count(DISTINCT user_session) AS total_sessions,
       count(*) AS total_events,
       count(*) FILTER (event_type = 'view') AS total_views,
       count(*) FILTER (event_type = 'cart') AS total_carts,
       count(*) FILTER (event_type = 'purchase') AS total_purchases,
       sum(paid)::DOUBLE AS total_spent,
       round(sum(paid) * 100 / greatest(total_purchases, 1)) / 100 AS avg_order_value
FROM $paid_events
GROUP BY user_id
