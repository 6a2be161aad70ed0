SELECT count(date_uuid) AS number_of_sales, sum(product_quantity)::BIGINT AS product_quantity_count, location
FROM lines JOIN stores USING (store_code) GROUP BY ALL ORDER BY location DESC
