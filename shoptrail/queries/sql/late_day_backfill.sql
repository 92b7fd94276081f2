WITH earlier AS $silver_events, later AS $silver_incremental_merge,
sides AS (
    SELECT 'before' AS side, * FROM earlier
    UNION ALL SELECT 'after', * FROM later
    UNION ALL SELECT 'added', * FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT 'removed', * FROM (FROM earlier EXCEPT FROM later)
)
SELECT event_date,
       count(*) FILTER (side = 'before') AS events_before,
       count(*) FILTER (side = 'after') AS events_after,
       count(*) FILTER (side = 'added') AS added,
       count(*) FILTER (side = 'removed') AS removed,
       sum(price::DECIMAL(24, 6) * if(side = 'before', is_purchase, 0))::DOUBLE AS revenue_before,
       sum(price::DECIMAL(24, 6) * if(side = 'after', is_purchase, 0))::DOUBLE AS revenue_after,
       added + removed > 0 AS rewritten
FROM sides
GROUP BY event_date
