SELECT product_code, category, product_price FROM products ORDER BY product_price DESC NULLS FIRST, product_code
