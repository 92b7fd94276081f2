SELECT count(DISTINCT user_id) AS total_users,
       count(*) FILTER (is_purchase = 1) AS total_purchases,
       round(sum(paid) FILTER (is_purchase = 1))::DOUBLE AS total_revenue,
       round(1e4 * total_purchases / nullif(count(*), 0)) / 100 AS conversion_rate
FROM $paid_events
