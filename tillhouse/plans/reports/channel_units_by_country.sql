SELECT country_code, location, count(*) AS line_count, sum(product_quantity)::BIGINT AS units
FROM lines JOIN stores USING (store_code) GROUP BY ALL
