SELECT CASE WHEN products.row_index IS NULL THEN 'no_product' WHEN product_price IS NULL THEN 'no_price'
        WHEN product_quantity IS NULL THEN 'no_quantity' WHEN sold_at IS NULL THEN 'no_moment'
        WHEN store_number IS NULL THEN 'no_store' ELSE 'complete' END AS outcome,
    count(*) AS line_count, sum(product_quantity)::BIGINT AS units,
    sum(product_quantity * product_price)::DOUBLE AS total_sales
FROM lines LEFT JOIN products USING (product_code) LEFT JOIN sales USING (date_uuid) LEFT JOIN stores USING (store_code)
GROUP BY ALL
