WITH members AS (
    SELECT user_uuid, year(join_date)::INTEGER AS join_year, count(*) OVER (PARTITION BY year(join_date)) AS cohort_size
    FROM users)
SELECT join_year, (year(sold_at) - join_year)::INTEGER AS years_since, count(DISTINCT user_uuid) AS active_customers,
    cohort_size, count(DISTINCT user_uuid) / cohort_size AS retention
FROM lines JOIN sales USING (date_uuid) JOIN members USING (user_uuid)
WHERE year(sold_at) >= join_year GROUP BY join_year, years_since, cohort_size
