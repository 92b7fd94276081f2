WITH days AS (
    SELECT event_month::DATE + unnest(range(day(last_day(event_month))))::INT AS date_day
    FROM (SELECT DISTINCT event_month FROM $silver_events)
)
FROM $described_days
