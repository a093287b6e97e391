SELECT DISTINCT * FROM customer_updates
