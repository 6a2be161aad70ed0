WITH gaps AS (SELECT sold_at, date_diff('second', sold_at, lead(sold_at) OVER (ORDER BY sold_at)) AS gap FROM sales)
SELECT year(sold_at)::INTEGER AS year, avg(gap) AS actual_time_taken
FROM gaps GROUP BY ALL ORDER BY actual_time_taken DESC NULLS FIRST, year LIMIT 5
