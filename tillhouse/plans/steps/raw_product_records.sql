SELECT * REPLACE (read_whole(row_index)::BIGINT AS row_index) FROM product_records
