WITH gaps AS (
    SELECT store_code, year(sold_at)::INTEGER AS year,
        date_diff('second', sold_at, lead(sold_at) OVER (PARTITION BY store_code ORDER BY sold_at)) AS gap
    FROM (SELECT DISTINCT store_code, date_uuid FROM lines WHERE store_code IS NOT NULL) JOIN sales USING (date_uuid))
SELECT store_code, year, count(*) AS gap_count, avg(gap) AS mean_seconds, median(gap) AS median_seconds,
    max(gap) AS longest_seconds
FROM gaps WHERE gap IS NOT NULL GROUP BY ALL
