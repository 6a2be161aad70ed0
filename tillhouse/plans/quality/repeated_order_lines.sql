SELECT min(row_index) AS first_row_index, max(row_index) AS last_row_index, count(*) AS copies, date_uuid, product_code
FROM lines WHERE date_uuid IS NOT NULL
GROUP BY date_uuid, user_uuid, card_number, store_code, product_code, product_quantity HAVING count(*) > 1
