SELECT user_id, recency_days, frequency, monetary, view_to_cart_rate, cart_to_purchase_rate, avg_order_value,
       cluster_no, cluster_label
FROM $buyers JOIN buyer_labels USING (user_id)
