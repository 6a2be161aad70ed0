SELECT longitude AS raw_value, count(*) AS row_count, read_number(longitude) AS value
FROM store_records GROUP BY longitude
