WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY product_code) AS sales_with
    FROM (SELECT DISTINCT date_uuid, product_code FROM lines WHERE date_uuid IS NOT NULL AND product_code IS NOT NULL))
SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS together, a.sales_with AS sales_a,
    b.sales_with AS sales_b,
    count(*) * (SELECT count(DISTINCT date_uuid) FROM entries) / (a.sales_with * b.sales_with) AS lift
FROM entries a JOIN entries b USING (date_uuid) WHERE a.product_code < b.product_code
GROUP BY product_a, product_b, sales_a, sales_b HAVING count(*) >= 3
