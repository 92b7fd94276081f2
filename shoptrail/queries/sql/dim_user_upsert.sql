WITH raw AS $log_and_feed,
earlier AS $dim_user,
later AS (WITH bronze_events_raw AS (FROM raw) FROM $dim_user)
SELECT later.*,
       CASE WHEN earlier.user_id IS NULL THEN 'insert'
            WHEN earlier.total_events <> later.total_events THEN 'update'
            ELSE 'unchanged'
       END AS change
FROM later LEFT JOIN earlier ON later.user_id = earlier.user_id
UNION ALL
SELECT *, 'delete' FROM earlier ANTI JOIN later USING (user_id)
