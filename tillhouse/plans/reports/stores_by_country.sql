SELECT country_code, count(*) AS total_no_stores
FROM stores GROUP BY ALL ORDER BY total_no_stores DESC, country_code
