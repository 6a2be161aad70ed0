SELECT *, read_luhn(value) AS valid_card_number
FROM (SELECT card_number AS raw_value, count(*) AS row_count, read_card(card_number) AS value
      FROM card_details GROUP BY card_number)
