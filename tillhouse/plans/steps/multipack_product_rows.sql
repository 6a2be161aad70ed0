SELECT * FROM product_details WHERE regexp_matches(weight, '\d *x *\d')
