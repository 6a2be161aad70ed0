SELECT * EXCLUDE (first_name, last_name, level_0, column_1) FROM legacy_orders
