WITH bills AS (
    SELECT *, CASE lower(trim(payment_status, ' '))
        WHEN 'paid' THEN 'Paid' WHEN 'late' THEN 'Late' WHEN 'partial' THEN 'Partial' WHEN 'default' THEN 'Default'
        ELSE 'Unknown' END AS status
    FROM (SELECT DISTINCT * FROM billing_history WHERE customer_id IS NOT NULL)
)
SELECT
    customer_id,
    count(*) AS bills,
    CAST(coalesce(sum(amount_due), 0) AS DECIMAL(20, 2)) AS total_due,
    CAST(coalesce(sum(amount_paid), 0) AS DECIMAL(20, 2)) AS total_paid,
    CAST(coalesce(sum(amount_due), 0) - coalesce(sum(amount_paid), 0) AS DECIMAL(21, 2)) AS outstanding,
    count(*) FILTER (WHERE status = 'Late') AS late_bills,
    count(*) FILTER (WHERE status = 'Default') AS default_bills,
    CAST(sum(payment_date - billing_month) AS DOUBLE) / count(payment_date - billing_month) AS avg_days_to_pay
FROM bills
GROUP BY customer_id
