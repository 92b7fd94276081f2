SELECT brand, category_level1, cluster_label, rfm_segment,
       count(*) AS events, count(DISTINCT user_id) AS users,
       count(*) FILTER (is_purchase = 1) AS purchases, sum(paid)::DOUBLE AS revenue
FROM $segmented_events
GROUP BY CUBE (brand, category_level1, cluster_label, rfm_segment)
HAVING count(*) > 0
   AND (grouping(cluster_label) = 1 OR cluster_label IS NOT NULL)
   AND (grouping(rfm_segment) = 1 OR rfm_segment IS NOT NULL)
