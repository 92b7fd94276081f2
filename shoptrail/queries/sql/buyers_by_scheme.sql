-- Each buyer twice: under their RFM segment, and under their cluster label.
SELECT unnest(['rfm', 'cluster']) AS scheme, unnest([rfm_segment, coalesce(cluster_label, 'Unlabelled')]) AS segment,
       recency_days, monetary
FROM $rfm_segments LEFT JOIN buyer_labels USING (user_id)
