SELECT * FROM date_records
