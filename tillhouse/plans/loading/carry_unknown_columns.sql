WITH product_cells AS (
    SELECT object_id, names, cells[list_position(names, 'product_code')] AS code, unnest(names) AS name,
        unnest(cells) AS cell, generate_subscripts(names, 1) AS place
    FROM csv_rows WHERE len(cells) = len(names) AND cells[list_position(names, 'category')] IN (FROM categories)),
date_objects AS (
    SELECT object_id, element.value AS record
    FROM json_files, json_each(document) element
    WHERE json_type(document) = 'ARRAY' AND element.type = 'OBJECT'
    UNION ALL
    SELECT object_id, json_group_object(member.key, cell.value)
    FROM json_files, json_each(document) member, json_each(member.value) cell
    WHERE json_type(document) = 'OBJECT' AND member.type = 'OBJECT'
    GROUP BY object_id, cell.key),
dates AS (
    SELECT *, record ->> 'date_uuid' AS date_uuid FROM date_objects
    WHERE (record ->> 'time_period') IN (FROM periods)),
card_pages AS (
    SELECT document_id,
        [string_split(line, chr(9)) FOR line IN string_split(page, chr(10)) IF contains(line, chr(9))] AS parsed
    FROM (SELECT document_id, unnest(pages) AS page FROM card_documents)),
card_cells AS (
    SELECT document_id, names, cells[list_position(names, 'card_number')] AS number, unnest(names) AS name,
        unnest(cells) AS cell, generate_subscripts(names, 1) AS place
    FROM (SELECT document_id, parsed[1] AS names, unnest(parsed[2:]) AS cells FROM card_pages)
    WHERE cells[list_position(names, 'card_provider')] IN (FROM providers))
SELECT 'product' AS record_kind, object_id AS source_id,
    CASE WHEN code NOT IN ('', 'NULL', 'N/A') THEN code END AS record_key, name AS column_name, cell AS raw_value
FROM product_cells
WHERE place = list_position(names, name) AND cell NOT IN ('', 'NULL', 'N/A') AND name NOT IN
    ('', 'product_name', 'product_price', 'weight', 'category', 'EAN', 'date_added', 'uuid', 'removed', 'product_code')
UNION ALL
SELECT 'date', object_id, read_uuid(date_uuid), member.key, member.value ->> '$'
FROM dates, json_each(record) member
WHERE member.type <> 'NULL' AND member.key NOT IN ('timestamp', 'month', 'year', 'day', 'time_period', 'date_uuid')
UNION ALL
SELECT 'store', response_id, store_code, member.key, member.value ->> '$'
FROM store_records JOIN responses USING (response_id), json_each(record) member
WHERE NOT is_junk AND member.type <> 'NULL' AND member.key NOT IN ('address', 'longitude', 'lat', 'locality',
    'store_code', 'staff_numbers', 'opening_date', 'store_type', 'latitude', 'country_code', 'continent')
UNION ALL
SELECT 'card', document_id, read_card(number), name, cell
FROM card_cells
WHERE place = list_position(names, name) AND cell <> ''
    AND name NOT IN ('card_number', 'expiry_date', 'card_provider', 'date_payment_confirmed')
