SELECT activity_id, count(*) AS row_count
FROM usage_activity
GROUP BY activity_id
HAVING count(*) > 1 OR activity_id IS NULL
