SELECT phone_number AS raw_value, count(*) AS row_count,
    CASE WHEN read_phone(phone_number) IS NOT NULL THEN trim(phone_number, ' ') END AS value
FROM legacy_users GROUP BY phone_number
