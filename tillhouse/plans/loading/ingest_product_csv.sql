SELECT * EXCLUDE (modified_at) REPLACE (weight::DOUBLE::FLOAT AS weight) FROM delivered_products
