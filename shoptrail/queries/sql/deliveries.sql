-- The feed, with times as UTC wall-clock values.
SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time,
                  make_timestamp(epoch_us(arrived_at)) AS arrived_at)
FROM event_feed
