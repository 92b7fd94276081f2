SELECT user_id, product_id, sum(MAP {'view': 1, 'cart': 3, 'purchase': 5}[event_type])::BIGINT AS interaction_score
FROM $silver_events
GROUP BY ALL
