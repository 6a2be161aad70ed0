SELECT date_uuid, sold_at, sum(amount)::DOUBLE AS amount
FROM product_lines JOIN sales USING (date_uuid) GROUP BY ALL ORDER BY 3 DESC NULLS LAST, date_uuid LIMIT 10
