WITH events AS (
    SELECT (user_id, user_session) AS visit, event_type, event_time FROM $silver_events WHERE user_session IS NOT NULL
),
carts AS (
    FROM events AS cart
    WHERE event_type = 'cart' AND EXISTS (
        FROM events AS seen
        WHERE seen.visit = cart.visit AND seen.event_type = 'view' AND seen.event_time <= cart.event_time
    )
),
orders AS (
    FROM events AS bought
    WHERE event_type = 'purchase'
      AND EXISTS (FROM carts WHERE carts.visit = bought.visit AND carts.event_time <= bought.event_time)
),
visits AS (
    SELECT visit, min(event_time)::DATE AS session_date, list(DISTINCT event_type) AS steps
    FROM (
        FROM events
        UNION ALL SELECT visit, 'carted', event_time FROM carts
        UNION ALL SELECT visit, 'purchased', event_time FROM orders
    )
    GROUP BY visit
)
SELECT session_date, count(*) AS sessions,
       count(*) FILTER ('view' IN steps) AS viewed,
       count(*) FILTER ('carted' IN steps) AS carted,
       count(*) FILTER ('purchased' IN steps) AS purchased,
       count(*) FILTER ('purchase' IN steps AND 'purchased' NOT IN steps) AS other_purchased
FROM visits
GROUP BY session_date
