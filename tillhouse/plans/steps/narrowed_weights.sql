SELECT row_index, weight::DOUBLE AS kilograms, weight::DOUBLE::FLOAT AS weight FROM product_rows
