WITH held AS (SELECT DISTINCT user_id, user_session, product_id FROM $silver_events WHERE user_session IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS sessions FROM held),
pairs AS (
    SELECT own.product_id, other.product_id AS related_product_id, count(*) AS shared_sessions,
           count(*) / min(own.sessions) AS confidence,
           min(other.sessions) / (SELECT count(DISTINCT (user_id, user_session)) FROM held) AS share
    FROM counted AS own JOIN counted AS other USING (user_id, user_session)
    WHERE own.product_id != other.product_id
    GROUP BY own.product_id, other.product_id
)
SELECT product_id,
       (row_number() OVER (PARTITION BY product_id ORDER BY shared_sessions DESC, related_product_id))::INT AS rank,
       related_product_id, shared_sessions, confidence, confidence / share AS lift
FROM pairs
QUALIFY rank <= 10
