SELECT *, (row_number() OVER (PARTITION BY scheme ORDER BY inactive_pct DESC, segment))::INT AS rank
FROM (
    SELECT scheme, segment, count(*) AS customers, avg(recency_days) AS avg_recency,
           100 * count(*) FILTER (recency_days >= 14) / count(*) AS inactive_pct
    FROM $buyers_by_scheme
    GROUP BY ALL
)
