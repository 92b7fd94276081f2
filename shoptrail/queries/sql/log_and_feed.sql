-- Every raw row of the log and the feed. batch_no is null for the log.
FROM $raw_events
UNION ALL BY NAME
SELECT * EXCLUDE (delivery_id, arrived_at) FROM $deliveries
