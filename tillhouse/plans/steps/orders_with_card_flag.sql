SELECT row_index, raw.date_uuid, raw.user_uuid, raw.card_number, valid_card_number, raw.store_code, raw.product_code,
    raw.product_quantity
FROM legacy_orders raw JOIN lines USING (row_index)
