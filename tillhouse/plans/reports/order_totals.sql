SELECT count(*) AS line_count, sum(product_quantity)::BIGINT AS units, max(product_quantity) AS largest_quantity
FROM lines
