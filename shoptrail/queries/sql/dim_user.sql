SELECT *,
       CASE WHEN total_purchases >= 10 THEN 'Heavy Buyer'
            WHEN total_purchases >= 3 THEN 'Regular Buyer'
            WHEN total_purchases >= 1 THEN 'Occasional Buyer'
            ELSE 'Viewer Only'
       END AS buyer_segment
FROM $silver_users
