SELECT date_uuid, sold_at, lead(sold_at) OVER (ORDER BY sold_at, date_uuid) AS next_sold_at FROM sales
