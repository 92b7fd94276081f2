SELECT event_type AS value, count(*) AS n_records
FROM bronze_events_raw
WHERE event_type NOT IN ('view', 'cart', 'purchase')
GROUP BY ALL
