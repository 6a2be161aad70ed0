SELECT product_price AS raw_value, count(*) AS row_count, read_price(product_price) AS value
FROM product_details GROUP BY product_price
