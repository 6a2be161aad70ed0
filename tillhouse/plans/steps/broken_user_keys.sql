SELECT user_uuid, count(*) AS row_count, min(row_index) AS first_row_index
FROM user_rows GROUP BY ALL HAVING user_uuid IS NULL OR count(*) > 1
