SELECT DISTINCT * FROM date_details
