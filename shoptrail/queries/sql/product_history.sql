WITH events AS $silver_events,
days AS (
    SELECT product_id, event_date, category_code, brand
    FROM events
    GROUP BY product_id, event_date, category_code, brand
    QUALIFY row_number() OVER (PARTITION BY product_id, event_date ORDER BY count(*) DESC, category_code, brand) = 1
),
changes AS (
    FROM days
    QUALIFY [category_code, brand]
        IS DISTINCT FROM lag([category_code, brand]) OVER (PARTITION BY product_id ORDER BY event_date)
),
versions AS (
    SELECT product_id, (row_number() OVER in_time)::INT AS version, category_code, brand,
           event_date AS valid_from, lead(event_date) OVER in_time AS valid_to
    FROM changes
    WINDOW in_time AS (PARTITION BY product_id ORDER BY event_date)
)
SELECT versions.*, valid_to IS NULL AS is_current, count(*) AS events, min(price) AS min_price, max(price) AS max_price
FROM versions JOIN events USING (product_id)
WHERE event_date >= valid_from AND coalesce(event_date < valid_to, true)
GROUP BY ALL
