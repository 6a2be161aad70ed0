-- The views that the statements of the jobs share.
WITH
-- Raw rows that are not junk.
providers(name) AS (VALUES
    ('American Express'), ('Diners Club / Carte Blanche'), ('Discover'), ('JCB 15 digit'), ('JCB 16 digit'),
    ('Maestro'), ('Mastercard'), ('VISA 13 digit'), ('VISA 16 digit'), ('VISA 19 digit')),
categories(name) AS (VALUES
    ('diy'), ('food-and-drink'), ('health-and-beauty'), ('homeware'), ('pets'), ('sports-and-leisure'),
    ('toys-and-games')),
periods(name) AS (VALUES ('Morning'), ('Midday'), ('Evening'), ('Late_Hours')),
real_users AS (FROM legacy_users WHERE NOT regexp_full_match(coalesce(country_code, ''), 'NULL|[A-Z0-9]{10}')),
real_cards AS (FROM card_details WHERE card_provider IN (FROM providers)),
real_stores AS (FROM store_details WHERE NOT regexp_full_match(coalesce(lat, ''), 'NULL|[A-Z0-9]{10}')),
real_products AS (FROM product_details WHERE category IN (FROM categories)),
real_dates AS (FROM date_details WHERE time_period IN (FROM periods)),

-- Raw records inside deliveries.
csv_lines AS (
    SELECT object_id, modified_at, [
        [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
         FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
        FOR line IN regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+')] AS parsed
    FROM bucket_objects WHERE content_type = 'text/csv'),
csv_rows AS (SELECT object_id, modified_at, parsed[1] AS names, unnest(parsed[2:]) AS cells FROM csv_lines),
product_records AS (
    SELECT object_id, modified_at,
        cells[list_position(names, '')] AS row_index,
        cells[list_position(names, 'product_name')] AS product_name,
        cells[list_position(names, 'product_price')] AS product_price,
        cells[list_position(names, 'weight')] AS weight,
        cells[list_position(names, 'category')] AS category,
        cells[list_position(names, 'EAN')] AS ean,
        cells[list_position(names, 'date_added')] AS date_added,
        cells[list_position(names, 'uuid')] AS uuid,
        cells[list_position(names, 'removed')] AS removed,
        cells[list_position(names, 'product_code')] AS product_code
    FROM (SELECT * REPLACE ([CASE WHEN cell NOT IN ('', 'NULL', 'N/A') THEN cell END FOR cell IN cells] AS cells)
          FROM csv_rows WHERE len(cells) = len(names))),
json_files AS (
    SELECT object_id, modified_at, CASE WHEN json_valid(body) THEN body END AS document
    FROM bucket_objects WHERE content_type = 'application/json'),
json_rows AS (
    SELECT object_id, modified_at, element.value AS record
    FROM json_files, json_each(document) element
    WHERE json_type(document) = 'ARRAY' AND element.type = 'OBJECT'
    UNION ALL
    SELECT object_id, modified_at, json_group_object(member.key, cell.value)
    FROM json_files, json_each(document) member, json_each(member.value) cell
    WHERE json_type(document) = 'OBJECT' AND member.type = 'OBJECT'
        AND member.key IN ('timestamp', 'month', 'year', 'day', 'time_period', 'date_uuid')
    GROUP BY object_id, modified_at, cell.key),
date_records AS (
    SELECT object_id, modified_at, record ->> 'timestamp' AS sale_time, record ->> 'month' AS sale_month,
        record ->> 'year' AS sale_year, record ->> 'day' AS sale_day, record ->> 'time_period' AS time_period,
        record ->> 'date_uuid' AS date_uuid
    FROM json_rows),
page_tables AS (
    SELECT [string_split(line, chr(9)) FOR line IN string_split(page, chr(10)) IF contains(line, chr(9))] AS parsed
    FROM (SELECT unnest(pages) AS page FROM card_documents)),
card_records AS (
    SELECT nullif(cells[list_position(names, 'card_number')], '') AS card_number,
        nullif(cells[list_position(names, 'expiry_date')], '') AS expiry_date,
        nullif(cells[list_position(names, 'card_provider')], '') AS card_provider,
        nullif(cells[list_position(names, 'date_payment_confirmed')], '') AS date_payment_confirmed
    FROM (SELECT parsed[1] AS names, unnest(parsed[2:]) AS cells FROM page_tables)),
responses AS (
    SELECT *,
        CASE WHEN status_code = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS record,
        TRY_CAST(regexp_extract(request_path, '^/store_details/(\d{1,9})$', 1) AS BIGINT) AS store_number
    FROM store_api_log),
store_records AS (
    SELECT crawl_id, response_id, fetched_at, store_number, record ->> 'address' AS address,
        record ->> 'longitude' AS longitude, record ->> 'lat' AS lat, record ->> 'locality' AS locality,
        record ->> 'store_code' AS store_code, record ->> 'staff_numbers' AS staff_numbers,
        record ->> 'opening_date' AS opening_date, record ->> 'store_type' AS store_type,
        record ->> 'latitude' AS latitude, record ->> 'country_code' AS country_code,
        record ->> 'continent' AS continent,
        regexp_full_match(coalesce(record ->> 'lat', ''), 'NULL|[A-Z0-9]{10}') AS is_junk
    FROM responses WHERE record IS NOT NULL AND store_number IS NOT NULL),

-- Cleaned rows.
lines AS (
    SELECT row_index, date_uuid, user_uuid, card_number, read_luhn(card_number) AS valid_card_number, store_code,
        product_code, read_quantity(product_quantity) AS product_quantity
    FROM (SELECT * REPLACE (read_uuid(date_uuid) AS date_uuid, read_uuid(user_uuid) AS user_uuid,
                            read_card(card_number) AS card_number) FROM legacy_orders)),
messages AS (
    SELECT *, read_luhn(card_number) AS valid_card_number
    FROM (SELECT DISTINCT * REPLACE (
              read_uuid(date_uuid) AS date_uuid, read_uuid(user_uuid) AS user_uuid,
              read_card(card_number) AS card_number, read_quantity(product_quantity) AS product_quantity)
          FROM order_feed)),
new_lines AS (FROM messages WHERE kind = 'new'),
decisions AS (
    FROM messages WHERE row_index IS NOT NULL AND kind IN ('new', 'amend', 'cancel')
    QUALIFY row_number() OVER (PARTITION BY row_index ORDER BY received_at DESC, message_id DESC) = 1),
user_rows AS (
    SELECT * REPLACE (
        read_date(date_of_birth) AS date_of_birth, replace(address, chr(10), ', ') AS address,
        CASE WHEN country_code = 'GGB' THEN 'GB' ELSE country_code END AS country_code,
        read_phone(phone_number) AS phone_number, read_date(join_date) AS join_date,
        read_uuid(user_uuid) AS user_uuid)
    FROM real_users),
card_rows AS (
    SELECT card_number, read_luhn(card_number) AS valid_card_number, expiry_date, card_provider,
        read_date(date_payment_confirmed) AS date_payment_confirmed
    FROM (SELECT * REPLACE (read_card(card_number) AS card_number) FROM (SELECT DISTINCT * FROM real_cards))),
store_rows AS (
    SELECT * EXCLUDE (lat) REPLACE (
        replace(address, chr(10), ', ') AS address, read_number(longitude)::FLOAT AS longitude,
        read_staff(staff_numbers) AS staff_numbers, read_date(opening_date) AS opening_date,
        read_number(latitude)::FLOAT AS latitude,
        CASE WHEN continent IN ('eeEurope', 'eeAmerica') THEN continent[3:] ELSE continent END AS continent)
    FROM real_stores),
any_product_rows AS (
    SELECT object_id, modified_at, row_index, product_name, product_price, weight, category, ean, date_added, uuid,
        removed = 'Still_avaliable' AS still_available, product_code,
        CASE WHEN weight < 2 THEN 'Light' WHEN weight < 40 THEN 'Mid_Sized' WHEN weight < 140 THEN 'Heavy'
             WHEN weight >= 140 THEN 'Truck_Required' END AS weight_class
    FROM (SELECT * REPLACE (
              read_price(product_price) AS product_price, read_weight(weight) AS weight, read_digits(ean) AS ean,
              read_date(date_added) AS date_added, read_uuid(uuid) AS uuid)
          FROM (FROM real_products
                UNION ALL BY NAME
                SELECT * REPLACE (read_whole(row_index) AS row_index)
                FROM product_records WHERE category IN (FROM categories)))),
product_rows AS (SELECT * EXCLUDE (object_id, modified_at) FROM any_product_rows WHERE object_id IS NULL),
delivered_products AS (FROM any_product_rows WHERE object_id IS NOT NULL),
any_date_rows AS (
    SELECT *, CASE WHEN year BETWEEN 1600 AND 9999
        THEN TRY_CAST(year || '-' || month || '-' || day || ' ' || read_time(timestamp) AS TIMESTAMP) END AS sold_at
    FROM (SELECT object_id, modified_at, sale_time AS timestamp, read_whole(sale_month) AS month,
              read_whole(sale_year) AS year, read_whole(sale_day) AS day, time_period,
              read_uuid(date_uuid) AS date_uuid
          FROM (SELECT DISTINCT * FROM real_dates
                UNION ALL BY NAME
                FROM date_records WHERE time_period IN (FROM periods)))),
date_rows AS (SELECT * EXCLUDE (object_id, modified_at) FROM any_date_rows WHERE object_id IS NULL),
delivered_dates AS (FROM any_date_rows WHERE object_id IS NOT NULL),
price_changes AS (
    SELECT product_code, modified_at, product_price
    FROM delivered_products WHERE product_code IS NOT NULL AND product_price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_code, modified_at
        ORDER BY object_id DESC, row_index DESC NULLS LAST, product_price DESC) = 1),
latest_products AS (
    FROM delivered_products WHERE product_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_code ORDER BY modified_at DESC, object_id DESC, row_index DESC NULLS LAST) = 1),

-- One row per key.
users AS (FROM user_rows WHERE user_uuid IS NOT NULL QUALIFY row_index = min(row_index) OVER (PARTITION BY user_uuid)),
stores AS (
    SELECT *, CASE WHEN store_type = 'Web Portal' THEN 'Web' ELSE 'Offline' END AS location
    FROM store_rows WHERE store_code IS NOT NULL
    QUALIFY store_number = min(store_number) OVER (PARTITION BY store_code)),
products AS (
    FROM product_rows WHERE product_code IS NOT NULL
    QUALIFY row_index = min(row_index) OVER (PARTITION BY product_code)),
cards AS (SELECT card_number, min(card_provider) AS card_provider FROM card_rows GROUP BY ALL),
sales AS (
    SELECT date_uuid, min(sold_at) AS sold_at
    FROM date_rows WHERE date_uuid IS NOT NULL AND sold_at IS NOT NULL GROUP BY ALL),
dimension_keys AS (
    SELECT 'dim_date_times' AS table_name, 'date_uuid' AS column_name, date_uuid AS key_value FROM date_rows
    UNION ALL SELECT 'dim_users', 'user_uuid', user_uuid FROM user_rows
    UNION ALL SELECT 'dim_card_details', 'card_number', card_number FROM card_rows
    UNION ALL SELECT 'dim_store_details', 'store_code', store_code FROM store_rows
    UNION ALL SELECT 'dim_products', 'product_code', product_code FROM product_rows),

-- Order lines with what their keys lead to.
line_keys AS (
    SELECT row_index, unnest(['date_uuid', 'user_uuid', 'card_number', 'store_code', 'product_code']) AS column_name,
        unnest([date_uuid, user_uuid, card_number, store_code, product_code]) AS key_value
    FROM lines),
orphan_keys AS (FROM line_keys ANTI JOIN dimension_keys USING (column_name, key_value) WHERE key_value IS NOT NULL),
product_lines AS (
    SELECT lines.*, category, weight, weight_class, product_price, product_quantity * product_price AS amount
    FROM lines JOIN products USING (product_code)),
priced_lines AS (FROM product_lines WHERE amount IS NOT NULL)
