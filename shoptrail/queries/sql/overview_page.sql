WITH events AS (
    SELECT *, (event_type = 'purchase')::INT AS bought, price::DECIMAL(24, 6) * bought AS paid FROM $slice_events
),
panels(filter_id, panel, label, cnt, revenue, measure) AS (
    SELECT filter_id, 'daily', event_date::VARCHAR, sum(bought), sum(paid), 0 FROM events GROUP BY 1, 3
    UNION ALL
    SELECT filter_id, 'funnel', event_type, count(*), NULL, count(*) FROM events GROUP BY 1, 3
    UNION ALL
    SELECT filter_id, 'brands', brand, NULL, round(sum(paid))::DECIMAL(38, 6), round(sum(paid))
    FROM events WHERE brand <> 'Unknown' GROUP BY 1, 3
    UNION ALL
    SELECT filter_id, 'categories', category_level1, sum(bought), NULL, sum(bought)::BIGINT
    FROM events WHERE category_level1 <> 'Unknown' GROUP BY 1, 3
)
SELECT filter_id, panel,
       (row_number() OVER (PARTITION BY filter_id, panel ORDER BY measure DESC, label))::INT AS position,
       label, cnt::BIGINT AS cnt, revenue::DOUBLE AS revenue
FROM panels
QUALIFY panel = 'daily' OR position <= 10
