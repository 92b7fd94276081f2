WITH selected AS (FROM $slice_customers JOIN $buyers USING (user_id))
SELECT filter_id, 'cluster' AS panel, cluster_label AS label, count(*) AS customers,
       round(sum(recency_days) * 10 / count(*)) / 10 AS avg_recency,
       round(sum(frequency) * 10 / count(*)) / 10 AS avg_frequency,
       round(sum(monetary::DECIMAL(24, 2)) * 100 / (count(*) * 100)) AS avg_monetary,
       round(sum(selected.avg_order_value::DECIMAL(24, 2)) * 100 / (count(*) * 100)) AS avg_order_value
FROM selected
GROUP BY filter_id, cluster_label
UNION ALL BY NAME
SELECT filter_id, 'rfm' AS panel, rfm_segment AS label, count(*) AS customers
FROM selected
GROUP BY filter_id, rfm_segment
