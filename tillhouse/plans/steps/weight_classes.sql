SELECT weight AS raw_value, count(*) AS row_count,
    CASE WHEN kg < 2 THEN 'Light' WHEN kg < 40 THEN 'Mid_Sized' WHEN kg < 140 THEN 'Heavy'
         WHEN kg >= 140 THEN 'Truck_Required' END AS value
FROM (SELECT weight, read_weight(weight) AS kg FROM product_details) GROUP BY weight, kg
