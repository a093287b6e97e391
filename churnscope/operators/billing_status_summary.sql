WITH bills AS (
    SELECT DISTINCT * FROM billing_history
)
SELECT
    CAST(date_trunc('month', billing_month) AS DATE) AS billing_month,
    CASE lower(trim(payment_status, ' '))
        WHEN 'paid' THEN 'Paid' WHEN 'late' THEN 'Late' WHEN 'partial' THEN 'Partial' WHEN 'default' THEN 'Default'
        ELSE 'Unknown' END AS status,
    count(*) AS bills,
    count(DISTINCT customer_id) AS customers,
    CAST(coalesce(sum(amount_due), 0) AS DECIMAL(20, 2)) AS total_due,
    CAST(coalesce(sum(amount_paid), 0) AS DECIMAL(20, 2)) AS total_paid
FROM bills
GROUP BY 1, 2
ORDER BY 1 NULLS LAST, 2
