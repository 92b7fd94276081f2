-- The keys of the calendar dimension for the period of the event log.
SELECT unnest(range(20191101, 20191131))::INT AS date_id
