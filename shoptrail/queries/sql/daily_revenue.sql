SELECT event_date, sum(paid)::DOUBLE AS revenue, count(*) FILTER (is_purchase = 1) AS orders
FROM $paid_events
GROUP BY ALL
