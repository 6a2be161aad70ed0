SELECT card_provider, length(card_number)::INTEGER AS digit_count, count(*) AS card_count,
    count(*) FILTER (valid_card_number) AS valid_count, avg(valid_card_number::INTEGER) AS valid_share
FROM (SELECT DISTINCT card_provider, card_number, valid_card_number FROM card_rows WHERE card_number IS NOT NULL)
GROUP BY ALL
