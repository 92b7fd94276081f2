WITH events AS $silver_events,
selectable AS (
    SELECT brand FROM events WHERE brand <> 'Unknown' GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 100
)
SELECT brand, (row_number() OVER (PARTITION BY brand ORDER BY count(*) DESC, category_level1))::INT AS rank,
       category_level1, count(*) AS cnt
FROM events SEMI JOIN selectable USING (brand)
WHERE category_level1 <> 'Unknown'
GROUP BY brand, category_level1
QUALIFY rank <= 50
