WITH texts(column_name, raw) AS (
    SELECT 'date_of_birth', date_of_birth FROM real_users
    UNION ALL SELECT 'join_date', join_date FROM real_users
    UNION ALL SELECT 'date_payment_confirmed', date_payment_confirmed FROM real_cards
    UNION ALL SELECT 'opening_date', opening_date FROM real_stores
    UNION ALL SELECT 'date_added', date_added FROM real_products),
dates AS (
    SELECT column_name, trim(raw, ' ') AS text, read_date(raw) AS value,
        TRY_CAST(split_part(raw, '/', 1) AS INTEGER) AS before_slash
    FROM texts),
layouts AS (
    SELECT *, CASE
        WHEN text IS NULL THEN 'missing' WHEN value IS NULL THEN 'unreadable'
        WHEN text LIKE '%:%' THEN 'yyyy-M-d HH:mm:ss' WHEN text LIKE '%-%' THEN 'yyyy-M-d'
        WHEN before_slash > 31 THEN 'yyyy/M/d' WHEN before_slash > 12 THEN 'd/M/yyyy'
        WHEN before_slash > 0 THEN 'M/d/yyyy' WHEN text LIKE '%,%' THEN 'MMMM d, yyyy'
        WHEN regexp_matches(text, '^\d{4}') THEN 'yyyy MMMM d' WHEN regexp_matches(text, '^\d') THEN 'd MMMM yyyy'
        ELSE 'MMMM yyyy d' END AS layout
    FROM dates)
SELECT column_name, layout, count(*) AS row_count, min(value) AS earliest, max(value) AS latest,
    count(*) FILTER (layout = 'M/d/yyyy' AND day(value) <= 12 AND day(value) <> month(value)) AS ambiguous_count
FROM layouts GROUP BY ALL
