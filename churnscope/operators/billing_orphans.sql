SELECT b.*
FROM billing_history AS b
WHERE b.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers AS c WHERE c.customer_id = b.customer_id)
