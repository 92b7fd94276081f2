-- The buyers who have both an RFM segment and a cluster label.
FROM $rfm_segments JOIN buyer_labels USING (user_id)
