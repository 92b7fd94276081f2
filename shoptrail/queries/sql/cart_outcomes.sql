WITH clean AS $silver_events
FROM (WITH events AS (FROM clean) FROM $settled_carts)
