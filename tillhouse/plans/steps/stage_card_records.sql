SELECT * FROM card_details UNION ALL SELECT * FROM card_records
