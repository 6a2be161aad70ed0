WITH totals AS (
    SELECT user_uuid, max(sold_at)::DATE AS last_sale, count(DISTINCT date_uuid) AS sale_count, sum(amount) AS total
    FROM priced_lines JOIN sales USING (date_uuid) WHERE user_uuid IS NOT NULL GROUP BY ALL)
SELECT user_uuid, last_sale, sale_count, total::DOUBLE AS total_sales,
    (1 + 5 * (rank() OVER (ORDER BY last_sale) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY sale_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total) - 1) // count(*) OVER ())::INTEGER AS value_score
FROM totals
