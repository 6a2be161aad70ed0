SELECT country_code, count(phone_number) AS with_phone FROM user_rows GROUP BY ALL
