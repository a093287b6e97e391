SELECT u.*
FROM usage_activity AS u
WHERE u.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers AS c WHERE c.customer_id = u.customer_id)
