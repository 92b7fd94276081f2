SELECT filter_id, event_time, event_type, product_id, category_id, category_code, events.brand, price,
       user_id, user_session, event_date, events.category_level1
FROM $segmented_events AS events
JOIN report_filters AS wanted
  ON (wanted.brand IS NULL OR wanted.brand = events.brand)
 AND (wanted.category_level1 IS NULL OR wanted.category_level1 = events.category_level1)
 AND (wanted.cluster_label IS NULL OR wanted.cluster_label = events.cluster_label)
 AND (wanted.rfm_segment IS NULL OR wanted.rfm_segment = events.rfm_segment)
