SELECT timestamp, month::VARCHAR AS month, year::VARCHAR AS year, day::VARCHAR AS day, time_period, date_uuid
FROM date_rows
