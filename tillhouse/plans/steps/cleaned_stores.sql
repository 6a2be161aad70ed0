SELECT cleaned.* REPLACE (read_number(raw.longitude) AS longitude, read_number(raw.latitude) AS latitude)
FROM store_rows cleaned JOIN store_details raw USING (store_number)
