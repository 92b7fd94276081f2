SELECT category_level1,
       count(*) FILTER (is_view = 1) AS views,
       count(*) FILTER (is_purchase = 1) AS purchases,
       purchases / nullif(views, 0) AS rate
FROM $silver_events
WHERE category_level1 <> 'Unknown'
GROUP BY category_level1
