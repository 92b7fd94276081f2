WITH stripped AS (
    SELECT * REPLACE (regexp_replace(category_code, '\A\p{Zs}+|\p{Zs}+\z', '', 'g') AS category_code,
                      regexp_replace(brand, '\A\p{Zs}+|\p{Zs}+\z', '', 'g') AS brand)
    FROM $raw_events
)
SELECT * REPLACE (if(category_code <> '', category_code, 'Unknown') AS category_code,
                  if(brand <> '', brand, 'Unknown') AS brand)
FROM stripped
