WITH cells AS (
    UNPIVOT (SELECT user_id, COLUMNS('recency|frequency|monetary|_rate|avg_order')::DOUBLE FROM $buyers)
    ON COLUMNS(* EXCLUDE (user_id))
),
scaled AS (
    SELECT user_id, name,
           if(min(value) OVER feature < max(value) OVER feature,
              (value - avg(value) OVER feature) / stddev_pop(value) OVER feature, 0) AS z
    FROM cells
    WINDOW feature AS (PARTITION BY name)
)
PIVOT scaled
ON name IN (recency_days, frequency, monetary, view_to_cart_rate, cart_to_purchase_rate, avg_order_value)
USING first(z)
