WITH announced AS (
    SELECT crawl_id, record ->> 'number_stores' AS number_stores
    FROM responses WHERE request_path = '/number_stores' AND record IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY crawl_id ORDER BY fetched_at DESC, response_id DESC) = 1),
expected AS (SELECT crawl_id, read_whole(number_stores)::BIGINT AS expected_stores FROM announced)
SELECT crawl_id, expected_stores, count(DISTINCT store_number) FILTER (record IS NOT NULL) AS fetched_stores,
    expected_stores - count(DISTINCT store_number) FILTER (record IS NOT NULL AND store_number < expected_stores)
        AS missing_stores,
    count(*) AS response_count, count(*) FILTER (status_code = 429) AS throttled_count,
    count(*) FILTER (status_code = 200 AND record IS NULL) AS broken_count,
    epoch(max(fetched_at) - min(fetched_at)) AS duration_seconds
FROM responses LEFT JOIN expected USING (crawl_id) GROUP BY crawl_id, expected_stores
