WITH touched AS $interaction_scores,
candidates AS (
    FROM (SELECT DISTINCT user_id FROM touched), (SELECT product_id, count(*) AS users FROM touched GROUP BY ALL)
)
SELECT user_id, product_id, (row_number() OVER (PARTITION BY user_id ORDER BY users DESC, product_id))::INT AS rank
FROM candidates ANTI JOIN touched USING (user_id, product_id)
QUALIFY rank <= 10
