WITH sold AS (SELECT product_code, sold_at FROM lines JOIN sales USING (date_uuid) WHERE product_quantity > 0)
SELECT product_code, category, date_added,
    (SELECT max(sold_at)::DATE FROM sold WHERE sold.product_code = products.product_code AND year(sold_at) < 2022)
        AS last_sold
FROM products ANTI JOIN (FROM sold WHERE year(sold_at) = 2022) USING (product_code) WHERE still_available
