SELECT * EXCLUDE (removed, product_code), removed = 'Still_avaliable' AS still_available, product_code
FROM product_details
