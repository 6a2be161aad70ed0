SELECT country_code AS raw_value, count(*) AS row_count, if(country_code = 'GGB', 'GB', country_code) AS value
FROM legacy_users GROUP BY country_code
