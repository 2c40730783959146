SELECT status, count(*) AS order_count FROM shop_orders GROUP BY status
ORDER BY order_count DESC, status ASC NULLS LAST
