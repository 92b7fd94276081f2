FROM $valid_events QUALIFY count(*) OVER (PARTITION BY user_id) <= 1000
