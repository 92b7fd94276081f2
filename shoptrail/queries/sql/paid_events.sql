-- Clean events with what was paid, as an exact decimal.
SELECT *, price::DECIMAL(24, 6) * is_purchase AS paid FROM $silver_events
