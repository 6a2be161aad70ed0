WITH counts AS (
    SELECT object_id, count(*) AS records
    FROM (SELECT object_id FROM product_records UNION ALL SELECT object_id FROM date_records) GROUP BY ALL)
SELECT object_id,
    nullif(regexp_extract(uri, '(?s)^s3://([^/]+)/(.+)$', 1), '') AS bucket,
    nullif(regexp_extract(uri, '(?s)^s3://([^/]+)/(.+)$', 2), '') AS object_key,
    CASE content_type WHEN 'text/csv' THEN 'csv' WHEN 'application/json' THEN 'json' ELSE 'unsupported' END AS reader,
    CASE WHEN reader <> 'unsupported' THEN coalesce(records, 0) END AS record_count
FROM bucket_objects LEFT JOIN counts USING (object_id)
