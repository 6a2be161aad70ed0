SELECT * FROM card_rows
