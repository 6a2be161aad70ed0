SELECT * RENAME (removed AS still_available) FROM product_details
