SELECT event_dow, event_hour, count(*) AS events, (rank() OVER (ORDER BY count(*) DESC))::INT AS rank
FROM $silver_events
GROUP BY event_dow, event_hour
