SELECT user_id, row_number() OVER (ORDER BY user_id) AS position, count(*)::INT AS recommendations,
       arg_min(score, rank) AS best_score, user_id IN (SELECT user_id FROM $silver_events) AS has_events
FROM $recommend_top_n
GROUP BY user_id
