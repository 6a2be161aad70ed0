WITH sightings AS (
    SELECT store_number, fetched_at, response_id, store_code, store_type, read_staff(staff_numbers) AS staff_numbers
    FROM store_records WHERE NOT is_junk),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY store_number ORDER BY fetched_at, response_id) AS place,
        row_number() OVER (
            PARTITION BY store_number, store_code, store_type, staff_numbers ORDER BY fetched_at, response_id)
            AS place_in_state
    FROM sightings)
SELECT store_number, (row_number() OVER in_time)::INTEGER AS version, store_code, store_type, staff_numbers,
    min(fetched_at) AS valid_from, lead(min(fetched_at)) OVER in_time AS valid_to, count(*) AS times_seen
FROM placed GROUP BY store_number, store_code, store_type, staff_numbers, place - place_in_state
WINDOW in_time AS (PARTITION BY store_number ORDER BY min(place))
