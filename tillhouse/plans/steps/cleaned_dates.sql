SELECT * EXCLUDE (sold_at) FROM date_rows
