WITH bills AS (
    SELECT *, CASE lower(trim(payment_status, ' '))
        WHEN 'paid' THEN 'Paid' WHEN 'late' THEN 'Late' WHEN 'partial' THEN 'Partial' WHEN 'default' THEN 'Default'
        ELSE 'Unknown' END AS status
    FROM (SELECT DISTINCT * FROM billing_history WHERE customer_id IS NOT NULL)
),
per AS (
    SELECT
        customer_id,
        count(*) AS bills,
        count(*) FILTER (WHERE status = 'Paid') AS n_paid,
        count(*) FILTER (WHERE status = 'Late') AS n_late,
        count(*) FILTER (WHERE status = 'Partial') AS n_partial,
        count(*) FILTER (WHERE status = 'Default') AS n_default,
        CAST(sum(payment_date - billing_month) AS DOUBLE) / count(payment_date - billing_month) AS avg_days_to_pay,
        max(payment_date - billing_month) AS max_days_to_pay
    FROM bills
    GROUP BY customer_id
)
SELECT
    customer_id,
    bills,
    CAST(CAST((20000 * n_paid + bills) // (2 * bills) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS paid_share,
    CAST(CAST((20000 * n_late + bills) // (2 * bills) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS late_share,
    CAST(CAST((20000 * n_partial + bills) // (2 * bills) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS partial_share,
    CAST(CAST((20000 * n_default + bills) // (2 * bills) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS default_share,
    avg_days_to_pay,
    max_days_to_pay
FROM per
