SELECT store_type, sum(amount)::DOUBLE AS total_sales,
    100 * sum(amount)::DOUBLE / nullif((SELECT sum(amount) FROM product_lines), 0) AS percentage_total
FROM product_lines JOIN stores USING (store_code)
GROUP BY store_type ORDER BY percentage_total DESC NULLS FIRST, store_type
