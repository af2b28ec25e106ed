SELECT DISTINCT category FROM dim_products
