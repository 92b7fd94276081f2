WITH places AS (
    SELECT *, row_number() OVER (ORDER BY total_views DESC, product_id) AS by_views,
              row_number() OVER (ORDER BY total_purchases DESC, product_id) AS by_purchases
    FROM $silver_products
)
SELECT product_id,
       if(by_views <= 10 AND total_views > 0, by_views, NULL)::INT AS view_rank,
       if(by_purchases <= 10 AND total_purchases > 0, by_purchases, NULL)::INT AS purchase_rank,
       total_views, total_purchases, view_rank + purchase_rank IS NOT NULL AS in_both
FROM places
WHERE coalesce(view_rank, purchase_rank) IS NOT NULL
