SELECT lines.row_index, sold_at, store_type, stores.country_code AS store_country,
    users.country_code AS customer_country, category, card_provider, product_price, product_quantity,
    (product_quantity * product_price)::DECIMAL(18, 2) AS amount
FROM lines
    LEFT JOIN sales USING (date_uuid)
    LEFT JOIN users USING (user_uuid)
    LEFT JOIN cards USING (card_number)
    LEFT JOIN stores USING (store_code)
    LEFT JOIN products USING (product_code)
