SELECT (row_number() OVER (ORDER BY purchases DESC, category_level1))::INT AS rank, category_level1, purchases
FROM $category_conversion
QUALIFY rank <= 10
