SELECT message_id, sold_at, date_uuid, user_uuid, card_number, valid_card_number, store_code, product_code,
    product_quantity
FROM new_lines
