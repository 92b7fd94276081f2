SELECT cluster_label, count(*) AS customers,
       round(sum(recency_days) * 10 / count(*)) / 10 AS avg_recency,
       round(sum(frequency) * 10 / count(*)) / 10 AS avg_frequency,
       round(sum(monetary::DECIMAL(24, 2)) * 100 / (count(*) * 100)) AS avg_monetary,
       round(sum(buyers.avg_order_value::DECIMAL(24, 2)) * 100 / (count(*) * 100)) AS avg_order_value
FROM $labeled_features AS buyers
GROUP BY cluster_label
