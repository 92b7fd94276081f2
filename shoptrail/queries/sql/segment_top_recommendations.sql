WITH listed AS (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY rfm_segment) AS audience
    FROM $recommend_top_n JOIN $rfm_segments USING (user_id)
)
SELECT rfm_segment, (row_number() OVER (PARTITION BY rfm_segment ORDER BY users DESC, product_id))::INT AS rank,
       product_id, users, users / audience AS reach, brand, category_code
FROM (SELECT rfm_segment, product_id, audience, count(*) AS users FROM listed GROUP BY ALL)
LEFT JOIN $dim_product USING (product_id)
QUALIFY rank <= 10
