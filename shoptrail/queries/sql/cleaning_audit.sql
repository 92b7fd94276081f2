WITH stages AS (
    SELECT event_time, 'raw' AS stage, brand, category_code FROM $raw_events
    UNION ALL SELECT event_time, 'valid', brand, category_code FROM $valid_events
    UNION ALL SELECT event_time, 'human', brand, category_code FROM $human_events
    UNION ALL SELECT event_time, 'clean', brand, category_code FROM $silver_events
)
SELECT coalesce(event_time::DATE::VARCHAR, 'unknown') AS day,
       count(*) FILTER (stage = 'raw') AS raw_rows,
       count(*) FILTER (stage = 'raw') - count(*) FILTER (stage = 'valid') AS invalid_rows,
       count(*) FILTER (stage = 'valid') - count(*) FILTER (stage = 'human') AS bot_rows,
       count(*) FILTER (stage = 'human') - count(*) FILTER (stage = 'clean') AS duplicate_rows,
       count(*) FILTER (stage = 'clean') AS clean_rows,
       count(*) FILTER (stage = 'clean' AND brand = 'Unknown') AS unknown_brand_rows,
       count(*) FILTER (stage = 'clean' AND category_code = 'Unknown') AS unknown_category_rows
FROM stages
GROUP BY 1
