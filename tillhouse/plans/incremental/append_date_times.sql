SELECT date_uuid, sold_at, time_period, object_id
FROM delivered_dates ANTI JOIN date_rows USING (date_uuid) WHERE date_uuid IS NOT NULL AND sold_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date_uuid ORDER BY sold_at, object_id, time_period) = 1
