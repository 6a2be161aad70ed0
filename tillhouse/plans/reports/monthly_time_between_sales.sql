WITH gaps AS (SELECT sold_at, epoch(lead(sold_at) OVER (ORDER BY sold_at) - sold_at) AS gap FROM sales)
SELECT year(sold_at)::INTEGER AS year, month(sold_at)::INTEGER AS month, avg(gap) AS mean_seconds
FROM gaps GROUP BY ALL
