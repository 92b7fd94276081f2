-- A purchase gets a key in the first batch that carries it, unless its user is a bot by then.
WITH valid AS (
    SELECT * REPLACE (coalesce(batch_no::DOUBLE, '-infinity') AS batch_no)
    FROM $log_and_feed
    WHERE event_time IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
      AND isfinite(price) AND price > 0 AND event_type IN ('view', 'cart', 'purchase')
),
counted AS (
    SELECT * REPLACE (regexp_replace(category_code, '\A\p{Zs}+|\p{Zs}+\z', '', 'g') AS category_code,
                      regexp_replace(brand, '\A\p{Zs}+|\p{Zs}+\z', '', 'g') AS brand),
           count(*) OVER (PARTITION BY user_id ORDER BY batch_no) AS rows_so_far,
           count(*) OVER (PARTITION BY user_id) AS rows_in_the_end
    FROM valid
),
purchases AS (
    SELECT event_time, user_id, product_id, price, user_session, category_id, rows_in_the_end,
           if(category_code <> '', category_code, 'Unknown'), if(brand <> '', brand, 'Unknown'),
           min(batch_no) AS first_batch
    FROM counted
    WHERE event_type = 'purchase' AND rows_so_far <= 1000
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY first_batch, event_time, user_id, product_id, price, user_session NULLS LAST)
           AS purchase_sk,
       user_id, product_id, replace(event_time::DATE::VARCHAR, '-', '')::INT AS date_id,
       price AS purchase_price, user_session, event_time AS purchased_at
FROM purchases
QUALIFY rows_in_the_end <= 1000
