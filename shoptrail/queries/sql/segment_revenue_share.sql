SELECT *, 100 * customers / sum(customers) OVER whole AS customer_pct,
       100 * revenue / sum(revenue) OVER whole AS revenue_pct
FROM (
    SELECT scheme, segment, count(*) AS customers, sum(monetary::DECIMAL(24, 2))::DOUBLE AS revenue
    FROM $buyers_by_scheme
    GROUP BY ALL
)
WINDOW whole AS (PARTITION BY scheme)
