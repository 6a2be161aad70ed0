SELECT sum(amount)::DOUBLE AS total_sales, year(sold_at)::INTEGER AS year, month(sold_at)::INTEGER AS month
FROM product_lines JOIN sales USING (date_uuid)
GROUP BY ALL ORDER BY total_sales DESC NULLS FIRST, year, month LIMIT 10
