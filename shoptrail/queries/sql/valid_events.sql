SELECT * EXCLUDE (reason) FROM $checked_events WHERE reason IS NULL
