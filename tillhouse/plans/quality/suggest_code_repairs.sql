SELECT column_name, written, min(key_value) AS meant, line_count
FROM (SELECT column_name, key_value AS written, count(*) AS line_count FROM orphan_keys GROUP BY ALL)
    JOIN dimension_keys USING (column_name)
WHERE column_name IN ('store_code', 'product_code') AND upper(trim(written, ' ')) = upper(trim(key_value, ' '))
GROUP BY ALL HAVING count(DISTINCT key_value) = 1
