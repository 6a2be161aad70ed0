SELECT product_code, count(*) AS row_count, sum(product_quantity)::BIGINT AS units
FROM lines ANTI JOIN products USING (product_code) WHERE product_code IS NOT NULL GROUP BY ALL
