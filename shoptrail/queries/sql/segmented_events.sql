-- Clean events with their user's cluster and RFM segment, if the user has both.
SELECT events.*, cluster_label, rfm_segment
FROM $paid_events AS events LEFT JOIN $customers USING (user_id)
