WITH valued AS (
    SELECT message_id, product_quantity, modified_at, coalesce(changes.product_price, products.product_price) AS price
    FROM new_lines
        ASOF LEFT JOIN price_changes changes ON changes.product_code = new_lines.product_code AND sold_at >= modified_at
        LEFT JOIN products ON products.product_code = new_lines.product_code)
SELECT message_id, price AS product_price, modified_at AS price_since,
    (product_quantity * price)::DECIMAL(18, 2) AS amount
FROM valued
