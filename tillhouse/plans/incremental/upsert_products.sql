SELECT product_code, product_name, product_price, weight::DOUBLE::FLOAT AS weight, category, still_available,
    change_type
FROM (
    SELECT *, 'kept' AS change_type FROM products ANTI JOIN latest_products USING (product_code)
    UNION ALL BY NAME SELECT *, 'updated' AS change_type FROM latest_products SEMI JOIN products USING (product_code)
    UNION ALL BY NAME SELECT *, 'inserted' AS change_type FROM latest_products ANTI JOIN products USING (product_code))
