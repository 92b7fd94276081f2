SELECT 'kpi' AS section, unnest([1, 2, 3, 4]) AS rank, unnest(['revenue', 'users', 'orders', 'aov']) AS name,
       unnest([revenue, users, orders, aov]) AS value
FROM $summary_kpis
UNION ALL SELECT 'brand', * FROM $top_brands WHERE rank <= 5
UNION ALL SELECT 'category', * FROM $top_categories WHERE rank <= 5
UNION ALL
SELECT 'cluster', (row_number() OVER (ORDER BY count(*) DESC, cluster_label))::INT, cluster_label, count(*)
FROM $labeled_features
GROUP BY cluster_label
