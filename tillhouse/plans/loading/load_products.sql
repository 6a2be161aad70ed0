SELECT * REPLACE (weight::DOUBLE::FLOAT AS weight) FROM product_rows
