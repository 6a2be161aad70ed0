WITH exported AS (SELECT row_index, sold_at, amount FROM priced_lines JOIN sales USING (date_uuid)),
entries AS (
    SELECT sold_at, amount, 'before' AS side FROM exported
    UNION ALL SELECT sold_at, amount, 'after' FROM exported ANTI JOIN decisions USING (row_index)
    UNION ALL SELECT sold_at, product_quantity * product_price, 'after'
    FROM decisions JOIN products USING (product_code) WHERE kind <> 'cancel'),
months AS (
    SELECT year(sold_at)::INTEGER AS year, month(sold_at)::INTEGER AS month,
        coalesce(sum(amount) FILTER (side = 'before'), 0) AS old_total,
        coalesce(sum(amount) FILTER (side = 'after'), 0) AS new_total
    FROM entries WHERE sold_at IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
SELECT year, month, old_total::DOUBLE AS sales_before, new_total::DOUBLE AS sales_after,
    old_total <> new_total AS changed
FROM months
