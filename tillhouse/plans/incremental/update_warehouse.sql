WITH merged AS (
    FROM lines ANTI JOIN decisions USING (row_index)
    UNION ALL BY NAME SELECT * EXCLUDE sold_at FROM decisions WHERE kind <> 'cancel'),
new_products AS (
    SELECT product_code, product_price FROM products ANTI JOIN latest_products USING (product_code)
    UNION ALL SELECT product_code, product_price FROM latest_products),
card_candidates AS (
    SELECT read_card(card_number) AS card_number, card_provider, read_date(date_payment_confirmed) AS confirmed, origin
    FROM (SELECT *, 'export' AS origin FROM card_details UNION ALL SELECT *, 'document' FROM card_records)
    WHERE card_provider IN (FROM providers)),
new_cards AS (
    FROM card_candidates
    QUALIFY row_number() OVER (PARTITION BY card_number ORDER BY confirmed DESC NULLS LAST, origin, card_provider) = 1),
crawled AS (
    SELECT store_code, store_type FROM store_records WHERE NOT is_junk
    QUALIFY row_number() OVER (PARTITION BY store_code ORDER BY store_number, fetched_at DESC, response_id DESC) = 1),
new_stores AS (SELECT store_code, store_type FROM stores ANTI JOIN crawled USING (store_code) UNION ALL FROM crawled),
new_dates AS (
    SELECT date_uuid, min(sold_at) AS sold_at FROM date_rows GROUP BY ALL
    UNION ALL
    SELECT date_uuid, min(sold_at) FROM delivered_dates ANTI JOIN date_rows USING (date_uuid)
    WHERE sold_at IS NOT NULL GROUP BY ALL),
joined AS (
    SELECT m.row_index, d.sold_at, s.store_type, c.card_provider,
        (m.product_quantity * p.product_price)::DECIMAL(18, 2) AS amount,
        [m.date_uuid, m.user_uuid, m.card_number, m.store_code, m.product_code]
            IS DISTINCT FROM [d.date_uuid, u.user_uuid, c.card_number, s.store_code, p.product_code] AS quarantined
    FROM merged m
    LEFT JOIN new_dates d ON m.date_uuid = d.date_uuid
    LEFT JOIN users u ON m.user_uuid = u.user_uuid
    LEFT JOIN new_cards c ON m.card_number = c.card_number
    LEFT JOIN new_stores s ON m.store_code = s.store_code
    LEFT JOIN new_products p ON m.product_code = p.product_code)
SELECT row_index, quarantined, sold_at, store_type, card_provider, amount FROM joined WHERE NOT quarantined
UNION ALL BY NAME SELECT row_index, quarantined FROM joined WHERE quarantined
