WITH facts AS $fact_events,
used AS (
    SELECT fact_table, dimension, key, count(*) AS n
    FROM (
        SELECT unnest(if(is_purchase = 1, ['fact_events', 'fact_purchases'], ['fact_events'])) AS fact_table,
               user_id AS dim_user, product_id AS dim_product, date_id::BIGINT AS dim_date
        FROM facts
    ) UNPIVOT (key FOR dimension IN (dim_user, dim_product, dim_date))
    GROUP BY ALL
),
members(dimension, key) AS (
    SELECT 'dim_user', user_id FROM $dim_user
    UNION ALL SELECT 'dim_product', product_id FROM $dim_product
    UNION ALL SELECT 'dim_date', date_id FROM $calendar_keys
),
checks AS (
    SELECT fact_table, unnest(['dim_user', 'dim_product', 'dim_date']) AS dimension
    FROM (VALUES ('fact_events'), ('fact_purchases')) AS facts(fact_table)
),
keys AS (
    SELECT fact_table, dimension, n, is_member
    FROM used
    FULL JOIN (SELECT *, true AS is_member FROM checks JOIN members USING (dimension))
        USING (fact_table, dimension, key)
)
SELECT fact_table, dimension,
       coalesce(sum(n), 0)::BIGINT AS fact_rows,
       coalesce(sum(n) FILTER (is_member IS NULL), 0)::BIGINT AS orphan_rows,
       count(n) FILTER (is_member IS NULL) AS orphan_keys,
       count(is_member) FILTER (n IS NULL) AS unused_keys
FROM checks LEFT JOIN keys USING (fact_table, dimension)
GROUP BY ALL
