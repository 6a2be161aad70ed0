WITH store_sales AS (
    SELECT store_code, date_uuid, min(sold_at) AS sold_at
    FROM new_lines WHERE store_code IS NOT NULL AND date_uuid IS NOT NULL AND sold_at IS NOT NULL GROUP BY ALL),
gaps AS (
    SELECT *, epoch(lead(sold_at) OVER (PARTITION BY store_code ORDER BY sold_at) - sold_at) AS gap FROM store_sales)
SELECT store_code, count(*) AS sale_count, min(sold_at) AS first_sale, max(sold_at) AS last_sale,
    avg(gap) AS mean_gap_seconds
FROM gaps GROUP BY ALL
