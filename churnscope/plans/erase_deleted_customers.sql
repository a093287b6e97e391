WITH deleted AS (
    SELECT lower(trim(customer_id, ' ')) AS key FROM customer_updates GROUP BY 1 HAVING arg_max(op, (changed_at, update_id)) = 'delete'
),
rows AS (
    SELECT 'customers' AS table_name, customer_id, true AS erasable FROM customers
    UNION ALL SELECT 'usage_activity', customer_id, true FROM usage_activity
    UNION ALL SELECT 'billing_history', customer_id, true FROM billing_history
    UNION ALL SELECT 'customer_updates', customer_id, op <> 'delete' FROM customer_updates
),
judged AS (
    SELECT table_name, erasable AND customer_id IS NOT NULL AND lower(trim(customer_id, ' ')) IN (SELECT key FROM deleted) AS erased FROM rows
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE erased) AS rows_erased, count(*) FILTER (WHERE NOT erased) AS rows_after
FROM judged
GROUP BY table_name
