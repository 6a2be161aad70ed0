WITH months AS (
    SELECT category, year(sold_at)::INTEGER AS year, month(sold_at)::INTEGER AS month, sum(amount) AS total
    FROM priced_lines JOIN sales USING (date_uuid) GROUP BY ALL)
SELECT this.category, this.year, this.month, this.total::DOUBLE AS total_sales,
    sum(this.total) OVER (PARTITION BY this.category, this.year ORDER BY this.month)::DOUBLE AS year_to_date,
    earlier.total::DOUBLE AS prior_year_sales,
    100 * (this.total - earlier.total)::DOUBLE / nullif(earlier.total, 0) AS growth_percent
FROM months this LEFT JOIN months earlier
    ON earlier.category = this.category AND earlier.year = this.year - 1 AND earlier.month = this.month
