SELECT billing_id, count(*) AS row_count
FROM billing_history
GROUP BY billing_id
HAVING count(*) > 1 OR billing_id IS NULL
