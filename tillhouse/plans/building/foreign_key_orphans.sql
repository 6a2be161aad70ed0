SELECT column_name, key_value AS missing_value, count(*) AS line_count, min(row_index) AS first_row_index
FROM orphan_keys GROUP BY ALL
