SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN order_id IS NULL THEN 'null_order_id' END,
      CASE WHEN customer_email IS NULL THEN 'null_email' END,
      CASE WHEN status IS NULL OR status NOT IN ('Processing', 'Shipped', 'In Transit', 'Delivered', 'Cancelled')
           THEN 'bad_status' END,
      CASE WHEN expected_delivery IS NOT NULL AND expected_delivery <> 'NA'
                AND NOT coalesce(regexp_full_match(expected_delivery, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                 AND try_strptime(expected_delivery, '%Y-%m-%d') IS NOT NULL, false)
           THEN 'bad_expected_delivery' END,
      CASE WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM shop_orders)
WHERE len(reasons) > 0
