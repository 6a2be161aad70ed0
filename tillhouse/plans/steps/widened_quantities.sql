SELECT row_index, product_quantity::BIGINT AS product_quantity FROM lines
