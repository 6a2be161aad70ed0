WITH sound AS (FROM lines ANTI JOIN orphan_keys USING (row_index)),
sold AS (FROM product_lines SEMI JOIN sound USING (row_index)),
months AS (
    SELECT year(sold_at) AS year, month(sold_at) AS month, sum(amount) AS total
    FROM sold JOIN sales USING (date_uuid) GROUP BY ALL),
best_months AS (FROM months QUALIFY total = max(total) OVER (PARTITION BY year)),
gaps AS (
    SELECT year(sold_at) AS year, date_diff('second', sold_at, lead(sold_at) OVER (ORDER BY sold_at)) AS gap
    FROM sales),
shares AS (
    SELECT store_type, 100 * sum(amount) / nullif((SELECT sum(amount) FROM sold), 0) AS share
    FROM sold JOIN stores USING (store_code) GROUP BY store_type),
reports(report, most, label, value, row_no) AS (
    SELECT 'stores_by_country', NULL, country_code, count(*)::DOUBLE,
        row_number() OVER (ORDER BY count(*) DESC, country_code)
    FROM stores GROUP BY country_code
    UNION ALL
    SELECT 'top_localities', 7, locality, count(*), row_number() OVER (ORDER BY count(*) DESC, locality)
    FROM stores GROUP BY locality
    UNION ALL
    SELECT 'top_sales_months', 6, month::VARCHAR, sum(total),
        row_number() OVER (ORDER BY sum(total) DESC NULLS FIRST, month)
    FROM months GROUP BY month
    UNION ALL
    SELECT 'sales_by_channel', NULL, location, count(date_uuid), row_number() OVER (ORDER BY location DESC)
    FROM sound JOIN stores USING (store_code) GROUP BY location
    UNION ALL
    SELECT 'sales_share_by_store_type', NULL, store_type, share,
        row_number() OVER (ORDER BY share DESC NULLS FIRST, store_type)
    FROM shares
    UNION ALL
    SELECT 'top_year_months', 10, year || '-' || month, total,
        row_number() OVER (ORDER BY total DESC NULLS FIRST, year, month)
    FROM months
    UNION ALL
    SELECT 'best_month_per_year', 10, year || '-' || month, total, row_number() OVER (ORDER BY total DESC, year, month)
    FROM best_months
    UNION ALL
    SELECT 'staff_by_country', NULL, country_code, sum(staff_numbers),
        row_number() OVER (ORDER BY sum(staff_numbers) DESC NULLS FIRST, country_code)
    FROM stores GROUP BY country_code
    UNION ALL
    SELECT 'country_store_type_sales', NULL, store_type, sum(amount),
        row_number() OVER (ORDER BY sum(amount), store_type)
    FROM sold JOIN stores USING (store_code) WHERE country_code = 'DE' GROUP BY store_type
    UNION ALL
    SELECT 'avg_time_between_sales', 5, year::VARCHAR, avg(gap),
        row_number() OVER (ORDER BY avg(gap) DESC NULLS FIRST, year)
    FROM gaps GROUP BY year)
SELECT report, row_no::INTEGER AS row_no, label, value FROM reports WHERE most IS NULL OR row_no <= most
