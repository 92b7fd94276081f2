WITH humans AS $human_events,
events AS (
    WITH bronze_events_raw AS (FROM humans) SELECT DISTINCT * FROM $normalized_events
)
SELECT *,
       event_time::DATE AS event_date,
       make_timestamp(year(event_time), month(event_time), 1, 0, 0, 0) AS event_month,
       hour(event_time)::INT AS event_hour,
       dayofweek(event_time)::INT AS event_dow,
       isodow(event_time) >= 6 AS is_weekend,
       string_split(category_code, '.')[1] AS category_level1,
       coalesce(string_split(category_code, '.')[2], '') AS category_level2,
       (event_type = 'view')::INT AS is_view,
       (event_type = 'cart')::INT AS is_cart,
       (event_type = 'purchase')::INT AS is_purchase
FROM events
