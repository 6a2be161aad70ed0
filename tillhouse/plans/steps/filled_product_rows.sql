SELECT * FROM product_details
WHERE coalesce(product_name, product_price, weight, category, ean, date_added, uuid, removed, product_code) IS NOT NULL
