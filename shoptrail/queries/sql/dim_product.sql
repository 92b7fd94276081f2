SELECT product_id, COLUMNS('^category_'), brand, COLUMNS('_price'), total_views, total_carts, total_purchases
FROM $silver_products
