WITH signed AS (SELECT read_uuid(user_uuid) AS user_uuid, first_name, last_name FROM legacy_orders),
outcomes AS (
    SELECT user_uuid, CASE
        WHEN signed.first_name IS NULL OR signed.last_name IS NULL THEN 'no_name'
        WHEN users.row_index IS NULL THEN 'no_user'
        WHEN signed.first_name = users.first_name AND signed.last_name = users.last_name THEN 'same'
        WHEN EXISTS (FROM real_users other
                     WHERE other.first_name = signed.first_name AND other.last_name = signed.last_name)
            THEN 'other_user'
        ELSE 'unknown_name' END AS outcome
    FROM signed LEFT JOIN users USING (user_uuid))
SELECT outcome, count(*) AS line_count, count(DISTINCT user_uuid) AS user_count FROM outcomes GROUP BY ALL
