SELECT row_index, product_quantity, product_price, amount::DECIMAL(18, 2) AS amount FROM product_lines
