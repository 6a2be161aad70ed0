SELECT row_index, sold_at, store_type, category, amount::DECIMAL(18, 2) AS amount
FROM priced_lines JOIN sales USING (date_uuid) JOIN stores USING (store_code)
