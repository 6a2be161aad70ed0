SELECT year(sold_at)::INTEGER AS year, month(sold_at)::INTEGER AS month, sum(amount)::DOUBLE AS total_sales
FROM priced_lines JOIN sales USING (date_uuid) GROUP BY year, month
QUALIFY sum(amount) * count(*) OVER (PARTITION BY year) > sum(sum(amount)) OVER (PARTITION BY year)
