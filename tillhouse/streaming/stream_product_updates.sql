SELECT product_code, product_price, still_available, modified_at, object_id FROM latest_products
