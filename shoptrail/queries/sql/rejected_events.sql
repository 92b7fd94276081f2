FROM $checked_events WHERE reason IS NOT NULL
