SELECT * REPLACE (weight::DOUBLE AS weight) FROM product_rows
