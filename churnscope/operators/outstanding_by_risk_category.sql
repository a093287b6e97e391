-- uses: base, behavior, scores
WITH bills AS (
    SELECT *, CASE lower(trim(payment_status, ' '))
        WHEN 'paid' THEN 'Paid' WHEN 'late' THEN 'Late' WHEN 'partial' THEN 'Partial' WHEN 'default' THEN 'Default'
        ELSE 'Unknown' END AS status
    FROM (SELECT DISTINCT * FROM billing_history WHERE customer_id IS NOT NULL)
),
balances AS (
    SELECT
        customer_id,
        count(*) AS bills,
        coalesce(sum(amount_due), 0) AS total_due,
        coalesce(sum(amount_due), 0) - coalesce(sum(amount_paid), 0) AS outstanding,
        count(*) FILTER (WHERE status = 'Late') AS late_bills,
        count(*) FILTER (WHERE status = 'Default') AS default_bills
    FROM bills
    GROUP BY customer_id
)
SELECT
    s.risk_category,
    count(*) AS customers,
    count(b.bills) AS billed_customers,
    coalesce(sum(b.bills), 0) AS bills,
    CAST(coalesce(sum(b.total_due), 0) AS DECIMAL(24, 2)) AS total_due,
    CAST(coalesce(sum(b.outstanding), 0) AS DECIMAL(24, 2)) AS outstanding,
    coalesce(sum(b.late_bills), 0) AS late_bills,
    coalesce(sum(b.default_bills), 0) AS default_bills
FROM scores AS s
LEFT JOIN balances AS b ON b.customer_id = s.customer_id
GROUP BY s.risk_category
ORDER BY s.risk_category
