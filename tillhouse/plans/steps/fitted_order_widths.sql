SELECT column_name, max(length(key_value))::INTEGER AS longest, longest AS width, 0::BIGINT AS too_long
FROM (VALUES ('card_number'), ('store_code'), ('product_code')) fitted(column_name)
    LEFT JOIN line_keys USING (column_name)
GROUP BY column_name
