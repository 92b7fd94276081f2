SELECT cluster_no,
       MAP {0: 'VIP', 1: 'Potential', 2: 'Passive', 3: 'At risk'}[cluster_no] AS cluster_name,
       count(*) AS customers,
       round(sum(COLUMNS(* EXCLUDE (user_id, cluster_no, cluster_label))::DECIMAL(24, 4))
             * 10000 / (count(*) * 100)) / 100
FROM $labeled_features
GROUP BY cluster_no
