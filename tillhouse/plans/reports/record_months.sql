WITH months AS (
    SELECT sum(amount) AS total, year(sold_at)::INTEGER AS year, month(sold_at)::INTEGER AS month
    FROM priced_lines JOIN sales USING (date_uuid) GROUP BY ALL)
SELECT total::DOUBLE AS total_sales, year, month
FROM months WHERE total IN (SELECT max(total) FROM months GROUP BY year)
