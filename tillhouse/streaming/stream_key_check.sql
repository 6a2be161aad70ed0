WITH used AS (
    SELECT message_id, unnest(['user_uuid', 'card_number', 'store_code', 'product_code']) AS column_name,
        unnest([user_uuid, card_number, store_code, product_code]) AS key_value
    FROM new_lines)
SELECT message_id, column_name, key_value AS missing_value
FROM used ANTI JOIN dimension_keys USING (column_name, key_value) WHERE key_value IS NOT NULL
