SELECT store_code, count(*) AS line_count, coalesce(sum(product_quantity * product_price), 0)::DOUBLE AS total_sales
FROM decisions LEFT JOIN products USING (product_code) WHERE kind <> 'cancel' GROUP BY ALL
