WITH placed AS (FROM lines JOIN stores USING (store_code))
SELECT country_code, store_type, count(DISTINCT user_uuid) AS customers, count(*) AS line_count,
    coalesce(sum(product_quantity), 0)::BIGINT AS units
FROM placed WHERE location = 'Offline' AND user_uuid IN (SELECT user_uuid FROM placed WHERE location = 'Web')
GROUP BY ALL
