-- Measuring recency to a later day shifts all buyers alike, and so changes no score.
WITH raw AS $log_and_feed,
earlier AS $rfm_segments,
later AS (WITH bronze_events_raw AS (FROM raw) FROM $rfm_segments),
moves AS (
    SELECT coalesce(earlier.rfm_segment, 'None') AS old_segment, coalesce(later.rfm_segment, 'None') AS new_segment,
           count(*) AS customers
    FROM earlier FULL JOIN later USING (user_id)
    GROUP BY ALL
)
SELECT *, customers / sum(customers) OVER (PARTITION BY old_segment) AS share FROM moves
