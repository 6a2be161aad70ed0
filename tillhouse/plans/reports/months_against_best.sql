WITH months AS (
    SELECT year(sold_at)::INTEGER AS year, month(sold_at)::INTEGER AS month, sum(amount)::DOUBLE AS total_sales
    FROM product_lines JOIN sales USING (date_uuid) GROUP BY ALL)
SELECT * FROM months JOIN (SELECT year, max(total_sales) AS best_sales FROM months GROUP BY year) USING (year)
