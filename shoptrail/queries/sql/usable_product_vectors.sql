FROM product_vectors WHERE len(factors) = 32 AND len(list_filter(factors, lambda x: isfinite(x))) = 32
