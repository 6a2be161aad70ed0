SELECT phone_number AS raw_value, count(*) AS row_count,
    translate(replace(replace(phone_number, '(0)', ''), '+44', '0'), '()- ', '') AS value
FROM legacy_users GROUP BY phone_number
