SELECT message_id, object_id, time_period
FROM new_lines LEFT JOIN delivered_dates records
    ON records.date_uuid = new_lines.date_uuid
    AND modified_at BETWEEN received_at - INTERVAL 24 HOUR AND received_at + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY modified_at, object_id, time_period) = 1
