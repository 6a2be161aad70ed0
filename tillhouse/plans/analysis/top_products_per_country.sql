SELECT country_code, category,
    row_number() OVER (PARTITION BY country_code, category ORDER BY sum(amount) DESC, product_code)::INTEGER
        AS sales_rank,
    product_code, sum(product_quantity)::BIGINT AS units, sum(amount)::DOUBLE AS total_sales
FROM priced_lines JOIN stores USING (store_code)
GROUP BY country_code, category, product_code QUALIFY sales_rank <= 5
