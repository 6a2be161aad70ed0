WITH RECURSIVE people AS (
    SELECT row_index, user_uuid, nullif(lower(trim(first_name, ' ')), '') AS first_name,
        nullif(lower(trim(last_name, ' ')), '') AS last_name, date_of_birth, phone_number
    FROM users),
links AS (
    SELECT one.row_index AS member, two.row_index AS other
    FROM people one JOIN people two USING (first_name, date_of_birth)
    WHERE one.last_name = two.last_name OR one.phone_number = two.phone_number),
reach(user_uuid, member) AS (
    SELECT user_uuid, row_index FROM people UNION SELECT user_uuid, other FROM reach JOIN links USING (member))
SELECT reach.user_uuid, arg_min(people.user_uuid, member) AS master_uuid, count(*) AS group_size
FROM reach JOIN people ON member = row_index GROUP BY ALL
