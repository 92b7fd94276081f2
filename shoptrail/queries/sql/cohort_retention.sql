WITH events AS (SELECT *, min(event_date) OVER (PARTITION BY user_id) AS cohort_date FROM $paid_events),
cohorts AS (SELECT cohort_date, count(DISTINCT user_id) AS cohort_users FROM events GROUP BY ALL)
SELECT cohort_date, (event_date - cohort_date)::INT AS days_since, cohort_users,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (is_purchase = 1) AS buyers,
       sum(paid)::DOUBLE AS revenue,
       active_users / cohort_users AS retention
FROM events JOIN cohorts USING (cohort_date)
GROUP BY cohort_date, days_since, cohort_users
