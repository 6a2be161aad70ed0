SELECT country_code, location, weight_class, count(*) AS line_count, sum(product_quantity)::BIGINT AS units,
    fsum(product_quantity * weight::DOUBLE) AS total_kg
FROM product_lines JOIN stores USING (store_code) WHERE product_quantity > 0 GROUP BY ALL
