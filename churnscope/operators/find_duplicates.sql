SELECT customer_id, count(*) AS count
FROM customers
GROUP BY customer_id
HAVING count(*) > 1
