SELECT 'shop_customers' AS table_name, count(*) AS row_count FROM shop_customers
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'shop_products', count(*) FROM shop_products
