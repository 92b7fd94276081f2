WITH steps AS (
    SELECT step, event_type, coalesce(counts.cnt, 0) AS cnt
    FROM (VALUES (1, 'view'), (2, 'cart'), (3, 'purchase')) AS funnel(step, event_type)
    LEFT JOIN $funnel_counts AS counts USING (event_type)
),
rates AS (SELECT *, cnt / nullif(lag(cnt) OVER (ORDER BY step), 0) AS step_rate FROM steps)
SELECT *, 1 - step_rate AS drop_off,
       step_rate IS NOT NULL AND row_number() OVER (ORDER BY step_rate NULLS LAST, step) = 1 AS is_worst
FROM rates
