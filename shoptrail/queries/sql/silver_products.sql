WITH events AS (
    SELECT *, (-count(*) OVER (PARTITION BY product_id, category_code, brand), category_code, brand) AS rarity
    FROM $silver_events
)
SELECT product_id, min(price) AS min_price, max(price) AS max_price,
       sum((price * 1e6)::HUGEINT) / (count(*) * 1e6) AS avg_price,
       arg_min(category_code, rarity) AS category_code,
       arg_min(category_level1, rarity) AS category_level1,
       arg_min(category_level2, rarity) AS category_level2,
       arg_min(brand, rarity) AS brand,
       count(*) AS total_events,
       count(*) FILTER (event_type = 'view') AS total_views,
       count(*) FILTER (event_type = 'cart') AS total_carts,
       count(*) FILTER (event_type = 'purchase') AS total_purchases
FROM events
GROUP BY product_id
