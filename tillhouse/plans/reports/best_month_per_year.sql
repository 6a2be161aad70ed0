WITH months AS (
    SELECT sum(amount) AS total, year(sold_at)::INTEGER AS year, month(sold_at)::INTEGER AS month
    FROM product_lines JOIN sales USING (date_uuid) GROUP BY ALL)
SELECT total::DOUBLE AS total_sales, year, month
FROM months WHERE (year, total) IN (SELECT year, max(total) FROM months GROUP BY year) AND total IS NOT NULL
ORDER BY total DESC, year, month LIMIT 10
