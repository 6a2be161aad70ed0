WITH candidates AS (
    SELECT read_card(card_number) AS card_number, expiry_date, card_provider,
        read_date(date_payment_confirmed) AS date_payment_confirmed, origin
    FROM (SELECT *, 'export' AS origin FROM card_details UNION ALL SELECT *, 'document' FROM card_records)
    WHERE card_provider IN (FROM providers))
SELECT * FROM candidates WHERE card_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY card_number ORDER BY date_payment_confirmed DESC NULLS LAST, origin, card_provider, expiry_date) = 1
