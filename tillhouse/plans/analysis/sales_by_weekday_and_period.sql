WITH sale_periods AS (
    SELECT date_uuid, sold_at, min(time_period) AS time_period
    FROM sales JOIN date_rows USING (date_uuid, sold_at) GROUP BY ALL)
SELECT isodow(sold_at)::INTEGER AS weekday, time_period, count(DISTINCT date_uuid) AS sale_count,
    sum(amount)::DOUBLE AS total_sales, sum(amount)::DOUBLE / count(DISTINCT date_uuid) AS average_sale
FROM priced_lines JOIN sale_periods USING (date_uuid) GROUP BY ALL
