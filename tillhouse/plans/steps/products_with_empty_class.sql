SELECT *, NULL::VARCHAR AS weight_class FROM product_details
