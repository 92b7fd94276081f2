SELECT round(sum(paid) FILTER (is_purchase = 1))::DOUBLE AS revenue,
       count(DISTINCT user_id) AS users,
       count(*) FILTER (is_purchase = 1) AS orders,
       round(sum(paid) * 100 / nullif(orders, 0)) / 100 AS aov
FROM $paid_events
