WITH listed AS (
    FROM $dot_products QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY dot DESC, product_id) <= 10
),
evaluated AS (
    SELECT count(*) AS relevant, count(dot) AS hits
    FROM $interaction_scores LEFT JOIN listed USING (user_id, product_id)
    SEMI JOIN $usable_user_vectors USING (user_id)
    GROUP BY user_id
    HAVING relevant >= 2
)
SELECT count(*) AS users, coalesce(avg(hits) / 10, 0) AS precision_at_k,
       coalesce(avg(hits / relevant), 0) AS recall_at_k
FROM evaluated
