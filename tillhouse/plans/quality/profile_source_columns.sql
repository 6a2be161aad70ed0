WITH cells AS (
    SELECT 'legacy_orders' AS table_name, column_name, value FROM legacy_orders UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (date_uuid, first_name, last_name, user_uuid, store_code, product_code, column_1))
    UNION ALL SELECT 'legacy_users', column_name, value
    FROM legacy_users UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_index)))
    UNION ALL SELECT 'card_details', column_name, value
    FROM card_details UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'store_details', column_name, value
    FROM store_details UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE store_number)))
    UNION ALL SELECT 'product_details', column_name, value
    FROM product_details UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_index)))
    UNION ALL SELECT 'date_details', column_name, value
    FROM date_details UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
text_columns AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE data_type = 'VARCHAR' AND table_name IN (
        'legacy_orders', 'legacy_users', 'card_details', 'store_details', 'product_details', 'date_details'))
SELECT table_name, column_name, count(cells.column_name) AS row_count,
    count(cells.column_name) - count(value) AS null_count,
    count(*) FILTER (value IN ('NULL', 'N/A', '')) AS placeholder_count, count(DISTINCT value) AS distinct_count,
    min(length(value))::INTEGER AS shortest, max(length(value))::INTEGER AS longest
FROM text_columns LEFT JOIN cells USING (table_name, column_name) GROUP BY ALL
