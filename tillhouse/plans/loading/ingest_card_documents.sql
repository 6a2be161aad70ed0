SELECT card_number, read_luhn(card_number) AS valid_card_number, expiry_date, card_provider,
    read_date(date_payment_confirmed) AS date_payment_confirmed
FROM (SELECT * REPLACE (read_card(card_number) AS card_number) FROM (SELECT DISTINCT * FROM card_records))
WHERE card_provider IN (FROM providers)
