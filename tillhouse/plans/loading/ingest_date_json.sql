SELECT sale_time AS timestamp, read_whole(sale_month)::VARCHAR AS month, read_whole(sale_year)::VARCHAR AS year,
    read_whole(sale_day)::VARCHAR AS day, time_period, read_uuid(date_uuid) AS date_uuid
FROM (SELECT DISTINCT * EXCLUDE (object_id, modified_at) FROM date_records)
WHERE time_period IN (FROM periods)
