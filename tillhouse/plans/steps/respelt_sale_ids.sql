SELECT row_index, raw.date_uuid AS written, lines.date_uuid
FROM legacy_orders raw JOIN lines USING (row_index) WHERE lines.date_uuid IS NOT NULL
