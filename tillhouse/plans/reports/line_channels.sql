SELECT row_index, store_type, location FROM lines JOIN stores USING (store_code)
