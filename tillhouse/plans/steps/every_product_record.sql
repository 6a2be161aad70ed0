SELECT * FROM product_details
UNION ALL BY NAME
SELECT * REPLACE (read_whole(row_index) AS row_index) FROM product_records
