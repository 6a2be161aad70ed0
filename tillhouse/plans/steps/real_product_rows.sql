SELECT * FROM real_products
