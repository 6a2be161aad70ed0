WITH totals AS (
    SELECT store_code, country_code, staff_numbers, coalesce(sum(amount), 0)::DECIMAL(30, 2) AS total
    FROM stores LEFT JOIN priced_lines USING (store_code) GROUP BY ALL)
SELECT store_code, country_code, staff_numbers, total::DOUBLE AS total_sales,
    total::DOUBLE / nullif(staff_numbers, 0) AS sales_per_head,
    CASE WHEN staff_numbers > 0 THEN (
        SELECT 1 + count(*) FROM totals rival
        WHERE rival.country_code IS NOT DISTINCT FROM own.country_code AND rival.staff_numbers > 0
            AND rival.total * own.staff_numbers > own.total * rival.staff_numbers) END::INTEGER AS country_rank
FROM totals own
