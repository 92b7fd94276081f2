WITH raw AS $log_and_feed,
earlier AS $dim_product,
later AS (WITH bronze_events_raw AS (FROM raw) FROM $dim_product)
SELECT later.*, earlier.product_id IS NULL AS is_new,
       coalesce(earlier.category_code <> later.category_code OR earlier.brand <> later.brand, false)
           AS attributes_changed
FROM later LEFT JOIN earlier ON later.product_id = earlier.product_id
