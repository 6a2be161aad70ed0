SELECT row_index, store_code, store_type, country_code, product_quantity FROM lines JOIN stores USING (store_code)
