SELECT count(*) AS users, count(*) FILTER (total_views > 0 AND total_carts = 0) AS view_only,
       100 * view_only / nullif(count(*), 0) AS pct
FROM $silver_users
