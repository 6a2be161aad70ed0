SELECT cleaned.country_code, count(*) - count(raw.phone_number) AS missing_count,
    count(raw.phone_number) - count(cleaned.phone_number) AS discarded_count,
    count(cleaned.phone_number) AS kept_count, count(DISTINCT cleaned.phone_number) AS distinct_kept
FROM user_rows cleaned JOIN legacy_users raw USING (row_index) GROUP BY ALL
