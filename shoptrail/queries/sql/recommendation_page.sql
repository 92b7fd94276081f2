SELECT request_id, user_id, rank, product_id, category_code, category_level1, brand,
       round(products.avg_price::DECIMAL(28, 10), 2)::DOUBLE AS avg_price, score AS relevance_score,
       cluster_label, rfm_segment, r_score, f_score, m_score
FROM user_lookups
JOIN $recommend_top_n USING (user_id)
LEFT JOIN $dim_product AS products USING (product_id)
LEFT JOIN $customers USING (user_id)
