SELECT * FROM card_records
