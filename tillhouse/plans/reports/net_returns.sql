SELECT store_code, product_code, sum(product_quantity)::BIGINT AS units FROM lines GROUP BY ALL HAVING units < 0
