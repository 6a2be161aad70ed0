SELECT date_of_birth AS raw_value, count(*) AS row_count, read_date(date_of_birth) AS value
FROM legacy_users GROUP BY date_of_birth
