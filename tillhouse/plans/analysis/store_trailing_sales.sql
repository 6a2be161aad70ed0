WITH daily AS (
    SELECT store_code, sold_at::DATE AS sold_on, sum(amount) AS total
    FROM priced_lines JOIN sales USING (date_uuid) WHERE store_code IS NOT NULL GROUP BY ALL)
SELECT store_code, today.sold_on, today.total::DOUBLE AS total_sales, sum(past.total)::DOUBLE AS trailing_sales,
    count(*)::INTEGER AS trading_days
FROM daily today JOIN daily past USING (store_code)
WHERE past.sold_on BETWEEN today.sold_on - 27 AND today.sold_on GROUP BY ALL
