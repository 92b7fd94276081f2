SELECT user_id, product_id, (row_number() OVER (PARTITION BY user_id ORDER BY dot DESC, product_id))::INT AS rank,
       round(dot * 1e4) / 1e4 + 0 AS score
FROM $dot_products ANTI JOIN $interaction_scores USING (user_id, product_id)
QUALIFY rank <= 10
