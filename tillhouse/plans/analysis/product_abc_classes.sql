WITH totals AS (SELECT product_code, sum(amount) AS total FROM priced_lines GROUP BY ALL HAVING total > 0),
ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank, sum(total) OVER best_first AS so_far,
        sum(total) OVER () AS whole
    FROM totals WINDOW best_first AS (ORDER BY total DESC, product_code))
SELECT product_code, total::DOUBLE AS total_sales, sales_rank, so_far::DOUBLE / whole AS cumulative_share,
    CASE WHEN so_far - total < 0.8 * whole THEN 'A' WHEN so_far - total < 0.95 * whole THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked
