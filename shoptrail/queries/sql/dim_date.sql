WITH days AS (SELECT strptime(date_id::VARCHAR, '%Y%m%d')::DATE AS date_day FROM $calendar_keys)
FROM $described_days
