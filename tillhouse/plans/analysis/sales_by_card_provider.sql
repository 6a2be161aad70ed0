SELECT card_provider, valid_card_number, count(*) AS line_count, count(DISTINCT card_number) AS card_count,
    sum(amount)::DOUBLE AS total_sales
FROM priced_lines LEFT JOIN cards USING (card_number) GROUP BY ALL
