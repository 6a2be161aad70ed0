SELECT row_index, product_code, product_price, still_available AND product_price IS NOT NULL AS still_available
FROM product_rows
