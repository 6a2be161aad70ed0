WITH RECURSIVE entries AS (
    SELECT DISTINCT user_uuid, product_code FROM lines WHERE user_uuid IS NOT NULL AND product_code IS NOT NULL),
threshold AS (SELECT greatest(20, count(DISTINCT user_uuid) / 10000) FROM entries),
sets(codes, buyers) AS (
    SELECT [product_code], list(user_uuid) FROM entries GROUP BY product_code HAVING count(*) >= (FROM threshold)
    UNION ALL
    SELECT list_append(codes, product_code), list(user_uuid)
    FROM (SELECT codes, unnest(buyers) AS user_uuid FROM sets) JOIN entries USING (user_uuid)
    WHERE product_code > codes[-1] GROUP BY codes, product_code HAVING count(*) >= (FROM threshold))
SELECT array_to_string(codes, '|') AS product_codes, len(codes)::INTEGER AS set_size, len(buyers) AS customers
FROM sets WHERE len(codes) > 1
