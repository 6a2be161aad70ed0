SELECT sold_at::DATE AS sold_on, location, count(date_uuid) AS number_of_sales,
    sum(product_quantity)::BIGINT AS product_quantity_count
FROM new_lines JOIN stores USING (store_code) WHERE sold_at IS NOT NULL GROUP BY ALL
