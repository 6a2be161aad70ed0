WITH dated AS (SELECT lines.*, sold_at::DATE AS sold_on FROM lines JOIN sales USING (date_uuid)),
expiries AS (
    SELECT card_number,
        max(last_day(TRY_CAST('20' || expiry_date[4:5] || '-' || expiry_date[1:2] || '-01' AS DATE))) AS expires
    FROM card_rows WHERE regexp_full_match(expiry_date, '(0[1-9]|1[0-2])/\d\d') GROUP BY ALL)
SELECT dated.row_index, 'before_join' AS rule, sold_on, join_date AS limit_date
FROM dated JOIN users USING (user_uuid) WHERE sold_on < join_date
UNION ALL SELECT dated.row_index, 'before_opening', sold_on, opening_date
FROM dated JOIN stores USING (store_code) WHERE sold_on < opening_date
UNION ALL SELECT dated.row_index, 'before_added', sold_on, date_added
FROM dated JOIN products USING (product_code) WHERE sold_on < date_added
UNION ALL SELECT dated.row_index, 'after_expiry', sold_on, expires
FROM dated JOIN expiries USING (card_number) WHERE sold_on > expires
