SELECT date_uuid, sold_at, lead(date_uuid) OVER in_time AS next_date_uuid,
    date_diff('second', sold_at, lead(sold_at) OVER in_time) AS gap_seconds
FROM sales WINDOW in_time AS (ORDER BY sold_at, date_uuid)
