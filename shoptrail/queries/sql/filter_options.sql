WITH events AS $silver_events, customers AS $customers,
choices(list_name, value, longest) AS (
    SELECT 'brand', brand, 100 FROM events WHERE brand <> 'Unknown'
    UNION ALL SELECT 'category_level1', category_level1, 50 FROM events WHERE category_level1 <> 'Unknown'
    UNION ALL SELECT 'cluster_label', cluster_label, NULL FROM customers
    UNION ALL SELECT 'rfm_segment', rfm_segment, NULL FROM customers
)
SELECT list_name, (row_number() OVER (PARTITION BY list_name ORDER BY count(*) DESC, value))::INT AS rank,
       value, count(*) AS cnt
FROM choices
GROUP BY list_name, value, longest
QUALIFY longest IS NULL OR rank <= longest
