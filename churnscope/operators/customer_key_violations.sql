SELECT customer_id, count(*) AS row_count
FROM customers
GROUP BY customer_id
HAVING count(*) > 1 OR customer_id IS NULL
