SELECT grouping(year, country_code, store_type)::INTEGER AS rolled_up, year, country_code, store_type,
    count(*) AS line_count, count(DISTINCT user_uuid) AS customers, sum(amount)::DOUBLE AS total_sales
FROM (SELECT year(sold_at)::INTEGER AS year, country_code, store_type, user_uuid, amount
      FROM priced_lines JOIN sales USING (date_uuid) JOIN stores USING (store_code))
GROUP BY CUBE (year, country_code, store_type) HAVING count(*) > 0
