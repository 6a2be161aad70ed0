SELECT sum(amount)::DOUBLE AS total_sales, month(sold_at)::INTEGER AS month
FROM product_lines JOIN sales USING (date_uuid)
GROUP BY ALL ORDER BY total_sales DESC NULLS FIRST, month LIMIT 6
