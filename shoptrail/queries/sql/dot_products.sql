-- Every user with every product, by brute force, if both have a complete vector.
SELECT user_id, product_id, list_dot_product(users.factors::DOUBLE[], products.factors::DOUBLE[]) AS dot
FROM $usable_user_vectors AS users, $usable_product_vectors AS products
