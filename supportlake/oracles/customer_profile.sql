WITH r AS (SELECT DISTINCT request_id, email FROM lookup_requests WHERE question = 'customer_profile'),
c AS (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY full_name ASC NULLS LAST, loyalty_tier ASC NULLS LAST,
         city ASC NULLS LAST, signup_date ASC NULLS LAST, total_orders ASC NULLS LAST,
         lifetime_value_inr ASC NULLS LAST) AS rn
  FROM shop_customers)
SELECT r.request_id, r.email, c.email IS NOT NULL AS found, c.full_name, c.loyalty_tier, c.total_orders,
       c.lifetime_value_inr,
       CASE WHEN c.email IS NULL OR c.full_name IS NULL THEN 'No customer found with email: ' || r.email
            ELSE 'Customer: ' || c.full_name || ' | Tier: ' || c.loyalty_tier || ' | City: ' || c.city
                 || ' | Total orders: ' || CAST(c.total_orders AS VARCHAR)
                 || ' | Lifetime value: INR ' || CAST(c.lifetime_value_inr AS VARCHAR)
                 || ' | Member since: ' || CAST(c.signup_date AS VARCHAR) END AS message
FROM r LEFT JOIN c ON c.email = r.email AND c.rn = 1
