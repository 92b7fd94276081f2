WITH cells AS (
    FROM (UNPIVOT $standardize_features ON COLUMNS(* EXCLUDE (user_id))) LEFT JOIN buyer_labels USING (user_id)
),
centres AS (
    SELECT cluster_no, name, min(cluster_label) AS cluster_label, avg(value) AS centre
    FROM cells WHERE cluster_no IS NOT NULL GROUP BY cluster_no, name
)
SELECT user_id, centres.cluster_no, centres.cluster_label, sqrt(sum((value - centre) ** 2)) AS distance
FROM cells JOIN centres USING (name)
WHERE cells.cluster_no IS NULL
GROUP BY 1, 2, 3
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY distance, centres.cluster_no) = 1
