WITH sold AS (
    SELECT sold_at, category, product_quantity * product_price AS amount,
        received_at > sold_at + INTERVAL 24 HOUR AS late
    FROM new_lines JOIN products USING (product_code))
SELECT date_trunc('hour', sold_at) AS hour_start, category, count(*) FILTER (NOT late) AS line_count,
    coalesce(sum(amount) FILTER (NOT late), 0)::DOUBLE AS total_sales, count(*) FILTER (late) AS late_count
FROM sold WHERE sold_at IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
