SELECT user_id, total_views, total_carts, total_purchases,
       round(users.total_spent::DECIMAL(24, 6), 2)::DOUBLE AS total_spent,
       active_days, total_sessions,
       coalesce(round(1e4 * total_carts / nullif(total_views, 0)) / 1e4, 0) AS view_to_cart_rate,
       coalesce(round(1e4 * total_purchases / nullif(total_carts, 0)) / 1e4, 0) AS cart_to_purchase_rate,
       avg_order_value,
       (DATE '2019-11-30' - last_seen_date)::INT AS recency_days,
       total_purchases AS frequency,
       round(users.total_spent::DECIMAL(24, 6), 2)::DOUBLE AS monetary,
       first_seen_date AS first_purchase_date, last_seen_date AS last_purchase_date
FROM $silver_users AS users
