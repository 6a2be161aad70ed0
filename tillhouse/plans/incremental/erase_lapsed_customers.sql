WITH published AS (FROM lines ANTI JOIN orphan_keys USING (row_index) LEFT JOIN sales USING (date_uuid)),
lapsed AS (
    SELECT user_uuid FROM users ANTI JOIN (FROM published WHERE sold_at >= '2016-01-01') USING (user_uuid)
    WHERE join_date < '2016-01-01'),
erased_cards AS (
    SELECT card_number AS erased_card FROM published SEMI JOIN lapsed USING (user_uuid)
    EXCEPT SELECT card_number FROM published ANTI JOIN lapsed USING (user_uuid))
SELECT user_uuid, count(row_index) AS line_count, max(sold_at) AS last_sale,
    count(DISTINCT erased_card) AS cards_deleted
FROM lapsed LEFT JOIN published USING (user_uuid) LEFT JOIN erased_cards ON card_number = erased_card
GROUP BY user_uuid
