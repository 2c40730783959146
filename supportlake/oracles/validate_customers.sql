SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN customer_id IS NULL THEN 'null_customer_id' END,
      CASE WHEN email IS NULL THEN 'null_email' END,
      CASE WHEN email IS NOT NULL AND email <> regexp_replace(email, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') THEN 'padded_email' END,
      CASE WHEN loyalty_tier IS NOT NULL AND loyalty_tier NOT IN ('Bronze', 'Silver', 'Gold', 'Platinum') THEN 'bad_tier' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM shop_customers)
WHERE len(reasons) > 0
