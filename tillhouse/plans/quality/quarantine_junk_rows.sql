SELECT table_name, deciding_value, count(*) AS row_count
FROM (
    SELECT 'legacy_users', country_code FROM (FROM legacy_users EXCEPT ALL FROM real_users)
    UNION ALL SELECT 'card_details', card_provider FROM (FROM card_details EXCEPT ALL FROM real_cards)
    UNION ALL SELECT 'store_details', lat FROM (FROM store_details EXCEPT ALL FROM real_stores)
    UNION ALL SELECT 'product_details', category FROM (FROM product_details EXCEPT ALL FROM real_products)
    UNION ALL SELECT 'date_details', time_period FROM (FROM date_details EXCEPT ALL FROM real_dates)
) junk(table_name, deciding_value)
GROUP BY ALL
