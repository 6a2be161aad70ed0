WITH prices AS (
    FROM price_changes
    UNION ALL SELECT product_code, NULL, product_price FROM products WHERE product_price IS NOT NULL),
starts AS (
    FROM prices
    QUALIFY product_price
        IS DISTINCT FROM lag(product_price) OVER (PARTITION BY product_code ORDER BY modified_at NULLS FIRST))
SELECT product_code, (row_number() OVER in_time)::INTEGER AS version, product_price, modified_at AS valid_from,
    lead(modified_at) OVER in_time AS valid_to
FROM starts WINDOW in_time AS (PARTITION BY product_code ORDER BY modified_at NULLS FIRST)
