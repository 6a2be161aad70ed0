SELECT phone_number AS raw_value, count(*) AS row_count, read_phone(phone_number) AS value
FROM legacy_users GROUP BY phone_number
