WITH cells(table_name, column_name, raw_value, unreadable) AS (
    SELECT 'legacy_orders', unnest(['date_uuid', 'user_uuid', 'card_number', 'product_quantity']),
        unnest([date_uuid, user_uuid, card_number::VARCHAR, product_quantity::VARCHAR]),
        unnest([read_uuid(date_uuid) IS NULL, read_uuid(user_uuid) IS NULL, read_card(card_number) IS NULL,
                read_quantity(product_quantity) IS NULL])
    FROM legacy_orders
    UNION ALL
    SELECT 'legacy_users', unnest(['date_of_birth', 'join_date', 'user_uuid']),
        unnest([date_of_birth, join_date, user_uuid]),
        unnest([read_date(date_of_birth) IS NULL, read_date(join_date) IS NULL, read_uuid(user_uuid) IS NULL])
    FROM real_users
    UNION ALL
    SELECT 'card_details', unnest(['card_number', 'date_payment_confirmed']),
        unnest([card_number, date_payment_confirmed]),
        unnest([read_card(card_number) IS NULL, read_date(date_payment_confirmed) IS NULL])
    FROM real_cards
    UNION ALL
    SELECT 'store_details', unnest(['staff_numbers', 'opening_date']), unnest([staff_numbers, opening_date]),
        unnest([read_staff(staff_numbers) IS NULL, read_date(opening_date) IS NULL])
    FROM real_stores
    UNION ALL
    SELECT 'product_details', unnest(['product_price', 'weight', 'ean', 'date_added', 'uuid']),
        unnest([product_price, weight, ean, date_added, uuid]),
        unnest([read_price(product_price) IS NULL, read_weight(weight) IS NULL, read_digits(ean) IS NULL,
                read_date(date_added) IS NULL, read_uuid(uuid) IS NULL])
    FROM real_products
    UNION ALL
    SELECT 'date_details', unnest(['sale_time', 'sale_month', 'sale_year', 'sale_day', 'date_uuid']),
        unnest([sale_time, sale_month, sale_year, sale_day, date_uuid]),
        unnest([read_time(sale_time) IS NULL, read_whole(sale_month) IS NULL, read_whole(sale_year) IS NULL,
                read_whole(sale_day) IS NULL, read_uuid(date_uuid) IS NULL])
    FROM real_dates)
SELECT table_name, column_name, raw_value, count(*) AS row_count
FROM cells WHERE unreadable AND raw_value IS NOT NULL GROUP BY ALL
