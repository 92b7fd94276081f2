WITH buyers AS $buyers,
edges AS (
    SELECT list_transform(quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]), lambda edge: round(edge, 6)) AS edges,
           greatest(count(*) - 1, 1) AS span
    FROM buyers
),
scored AS (
    SELECT user_id, recency_days, frequency, monetary,
           (5 - len(list_filter(edges, lambda edge: edge < recency_days)))::INT AS r_score,
           greatest(1, ceil(5 * (row_number() OVER (ORDER BY frequency, user_id) - 1) / span))::INT AS f_score,
           greatest(1, ceil(5 * (row_number() OVER (ORDER BY monetary, user_id) - 1) / span))::INT AS m_score
    FROM buyers, edges
)
SELECT *, concat(r_score, f_score, m_score)::INT AS rfm_score,
       CASE WHEN rfm_score::VARCHAR GLOB '[45][45][45]' THEN 'Champions'
            WHEN rfm_score::VARCHAR GLOB '[345][345]?' THEN 'Loyal Customers'
            WHEN rfm_score::VARCHAR GLOB '[45][12]?' THEN 'New Customers'
            WHEN rfm_score::VARCHAR GLOB '[12][345][345]' THEN 'At Risk'
            WHEN rfm_score::VARCHAR GLOB '[12][12]?' THEN 'Lost'
            ELSE 'Potential'
       END AS rfm_segment
FROM scored
