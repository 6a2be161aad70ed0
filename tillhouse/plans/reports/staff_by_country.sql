SELECT sum(staff_numbers)::BIGINT AS total_staff_numbers, country_code
FROM stores GROUP BY ALL ORDER BY total_staff_numbers DESC NULLS FIRST, country_code
