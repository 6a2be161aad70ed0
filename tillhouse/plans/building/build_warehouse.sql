WITH sources(table_name, source_rows) AS (
    SELECT 'orders_table', count(*) FROM legacy_orders
    UNION ALL SELECT 'dim_date_times', count(*) FROM date_details
    UNION ALL SELECT 'dim_users', count(*) FROM legacy_users
    UNION ALL SELECT 'dim_card_details', count(*) FROM card_details
    UNION ALL SELECT 'dim_store_details', count(*) FROM store_details
    UNION ALL SELECT 'dim_products', count(*) FROM product_details),
outcomes AS (
    SELECT table_name, count(*) AS cleaned, count(DISTINCT key_value) AS kept FROM dimension_keys GROUP BY ALL
    UNION ALL
    SELECT 'orders_table', count(*), count(*) - (SELECT count(DISTINCT row_index) FROM orphan_keys) FROM lines)
SELECT table_name, source_rows, coalesce(cleaned, 0) AS cleaned_rows, coalesce(cleaned - kept, 0) AS quarantined_rows,
    coalesce(kept, 0) AS published_rows
FROM sources LEFT JOIN outcomes USING (table_name)
