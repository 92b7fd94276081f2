SELECT event_type, count(*) AS cnt FROM $silver_events GROUP BY ALL
