-- The calendar columns of each date_day in the caller's table "days".
SELECT replace(date_day::VARCHAR, '-', '')::INT AS date_id, date_day,
       year(date_day)::INT AS year, month(date_day)::INT AS month, day(date_day)::INT AS day,
       dayofweek(date_day)::INT AS day_of_week, dayname(date_day) AS day_name,
       monthname(date_day) AS month_name, isodow(date_day) >= 6 AS is_weekend
FROM days
