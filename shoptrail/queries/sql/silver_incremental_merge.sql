WITH raw AS $log_and_feed
FROM (WITH bronze_events_raw AS (FROM raw) FROM $silver_events)
