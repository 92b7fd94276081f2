FROM $log_and_feed WHERE event_type = 'purchase'
