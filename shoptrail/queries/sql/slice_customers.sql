-- Every customer has a clean event, so they pass a selection exactly if one of their events does.
SELECT filter_id, user_id, cluster_no, cluster_label, rfm_score, rfm_segment
FROM $customers JOIN (SELECT DISTINCT filter_id, user_id FROM $slice_events) USING (user_id)
