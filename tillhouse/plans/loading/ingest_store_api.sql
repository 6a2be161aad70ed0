WITH latest AS (
    FROM store_records
    QUALIFY row_number() OVER (PARTITION BY crawl_id, store_number ORDER BY fetched_at DESC, response_id DESC) = 1)
SELECT crawl_id, store_number, replace(address, chr(10), ', ') AS address, read_number(longitude)::FLOAT AS longitude,
    locality, store_code, read_staff(staff_numbers) AS staff_numbers, read_date(opening_date) AS opening_date,
    store_type, read_number(latitude)::FLOAT AS latitude, country_code,
    CASE WHEN continent IN ('eeEurope', 'eeAmerica') THEN continent[3:] ELSE continent END AS continent
FROM latest WHERE NOT is_junk
