SELECT store_code, 100 * sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (), 0) AS percentage_total
FROM product_lines GROUP BY store_code
