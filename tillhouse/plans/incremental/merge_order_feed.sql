SELECT *, 'export' AS origin FROM lines ANTI JOIN decisions USING (row_index)
UNION ALL
SELECT row_index, date_uuid, user_uuid, card_number, valid_card_number, store_code, product_code, product_quantity,
    'feed'
FROM decisions WHERE kind <> 'cancel'
