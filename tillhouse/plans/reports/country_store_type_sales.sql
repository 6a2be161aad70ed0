SELECT sum(amount)::DOUBLE AS total_sales, store_type, country_code
FROM product_lines JOIN stores USING (store_code) WHERE country_code = 'DE'
GROUP BY ALL ORDER BY total_sales, store_type
