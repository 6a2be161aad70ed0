WITH flows AS (
    SELECT users.country_code AS customer_country, stores.country_code AS store_country, location,
        count(DISTINCT user_uuid) AS customers, sum(amount) AS total
    FROM priced_lines JOIN users USING (user_uuid) JOIN stores USING (store_code) GROUP BY ALL)
SELECT * EXCLUDE (total), total::DOUBLE AS total_sales,
    100 * total::DOUBLE / nullif(sum(total) OVER (PARTITION BY customer_country), 0) AS percent_of_spend
FROM flows
