SELECT is_weekend, products.category_level1, buyer_segment,
       count(*) AS purchases, count(DISTINCT user_id) AS buyers, sum(paid)::DOUBLE AS revenue
FROM $paid_events
JOIN $dim_product AS products USING (product_id)
JOIN $dim_user USING (user_id)
WHERE is_purchase = 1 AND event_date BETWEEN DATE '2019-11-01' AND DATE '2019-11-30'
GROUP BY ALL
