WITH lengths(table_name, column_name, stated, all_lengths) AS (
    SELECT 'orders_table', 'card_number', NULL, list(length(card_number)) FROM lines
    UNION ALL SELECT 'orders_table', 'store_code', NULL, list(length(store_code)) FROM lines
    UNION ALL SELECT 'orders_table', 'product_code', NULL, list(length(product_code)) FROM lines
    UNION ALL SELECT 'dim_users', 'first_name', 255, list(length(first_name)) FROM user_rows
    UNION ALL SELECT 'dim_users', 'last_name', 255, list(length(last_name)) FROM user_rows
    UNION ALL SELECT 'dim_users', 'country_code', NULL, list(length(country_code)) FROM user_rows
    UNION ALL SELECT 'dim_card_details', 'card_number', NULL, list(length(card_number)) FROM card_rows
    UNION ALL SELECT 'dim_card_details', 'expiry_date', NULL, list(length(expiry_date)) FROM card_rows
    UNION ALL SELECT 'dim_store_details', 'locality', 255, list(length(locality)) FROM store_rows
    UNION ALL SELECT 'dim_store_details', 'store_code', NULL, list(length(store_code)) FROM store_rows
    UNION ALL SELECT 'dim_store_details', 'store_type', 255, list(length(store_type)) FROM store_rows
    UNION ALL SELECT 'dim_store_details', 'country_code', NULL, list(length(country_code)) FROM store_rows
    UNION ALL SELECT 'dim_store_details', 'continent', 255, list(length(continent)) FROM store_rows
    UNION ALL SELECT 'dim_products', 'ean', NULL, list(length(ean)) FROM product_rows
    UNION ALL SELECT 'dim_products', 'product_code', NULL, list(length(product_code)) FROM product_rows
    UNION ALL SELECT 'dim_products', 'weight_class', 14, list(length(weight_class)) FROM product_rows
    UNION ALL SELECT 'dim_date_times', 'month', NULL, list(length(month::VARCHAR)) FROM date_rows
    UNION ALL SELECT 'dim_date_times', 'year', NULL, list(length(year::VARCHAR)) FROM date_rows
    UNION ALL SELECT 'dim_date_times', 'day', NULL, list(length(day::VARCHAR)) FROM date_rows
    UNION ALL SELECT 'dim_date_times', 'time_period', NULL, list(length(time_period)) FROM date_rows)
SELECT table_name, column_name, list_max(all_lengths)::INTEGER AS longest, coalesce(stated, longest) AS width,
    coalesce(len([size FOR size IN all_lengths IF size > stated]), 0) AS too_long
FROM lengths
