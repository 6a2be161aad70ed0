WITH RECURSIVE uses AS (
    SELECT DISTINCT user_uuid, card_number FROM lines WHERE user_uuid IS NOT NULL AND card_number IS NOT NULL),
links AS (
    SELECT DISTINCT one.user_uuid AS member, two.user_uuid AS other FROM uses one JOIN uses two USING (card_number)),
reach(user_uuid, member) AS (
    FROM links UNION SELECT user_uuid, other FROM reach JOIN links USING (member)),
members AS (SELECT user_uuid, min(member) AS group_id, count(*) AS user_count FROM reach GROUP BY ALL),
group_cards AS (
    SELECT group_id, count(DISTINCT card_number) AS card_count FROM members JOIN uses USING (user_uuid) GROUP BY ALL)
SELECT user_uuid, group_id, user_count, card_count FROM members JOIN group_cards USING (group_id)
