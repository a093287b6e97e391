SELECT *
FROM customers
WHERE customer_id IS NULL
   OR customer_id NOT IN (
        SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
   )
