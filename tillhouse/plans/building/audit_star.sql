WITH held AS (SELECT *, count(*) AS row_count FROM dimension_keys GROUP BY ALL),
keys(table_name, column_name) AS (VALUES
    ('dim_date_times', 'date_uuid'), ('dim_users', 'user_uuid'), ('dim_card_details', 'card_number'),
    ('dim_store_details', 'store_code'), ('dim_products', 'product_code'))
SELECT table_name, column_name, 'primary_key' AS constraint_type, coalesce(sum(row_count), 0)::BIGINT AS checked_rows,
    coalesce(sum(row_count) FILTER (key_value IS NULL OR row_count > 1), 0)::BIGINT AS violations
FROM keys LEFT JOIN held USING (table_name, column_name) GROUP BY ALL
UNION ALL
SELECT 'orders_table', column_name, 'foreign_key', (SELECT count(*) FROM legacy_orders), count(key_value)
FROM keys LEFT JOIN orphan_keys USING (column_name) GROUP BY column_name
