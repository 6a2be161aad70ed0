SELECT weight AS raw_value, count(*) AS row_count, read_weight(weight)::DOUBLE AS value
FROM product_details GROUP BY weight
