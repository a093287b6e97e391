WITH known AS (
    SELECT DISTINCT customer_id AS id, translate(trim(customer_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM customers WHERE customer_id IS NOT NULL
),
delivered AS (
    SELECT customer_id AS id, translate(trim(customer_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM usage_activity WHERE customer_id IS NOT NULL GROUP BY ALL
),
judged AS (
    SELECT d.id, bool_or(k.id = d.id) AS exact, count(k.id) AS alike, min(k.id) AS known_id
    FROM delivered AS d LEFT JOIN known AS k ON k.key = d.key GROUP BY d.id
)
SELECT
    activity_id,
    CASE WHEN NOT exact AND alike = 1 THEN known_id ELSE customer_id END AS customer_id,
    activity_date, calls_made, data_used_gb, sms_sent, support_tickets, payment_delay_days, complaints_filed,
    CASE WHEN customer_id IS NULL THEN 'missing' WHEN exact THEN 'exact' WHEN alike = 1 THEN 'repaired' ELSE 'unknown' END AS id_status
FROM (SELECT DISTINCT * FROM usage_activity) AS u
LEFT JOIN judged AS j ON j.id = u.customer_id
