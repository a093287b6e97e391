-- uses: base
WITH recent AS (
    SELECT DISTINCT * FROM usage_activity WHERE activity_date >= DATE '2026-04-01'
),
feats AS (
    SELECT
        customer_id,
        count(*) AS total_activities,
        CAST(sum(calls_made) AS DOUBLE) / count(calls_made) AS avg_calls,
        CAST(sum(data_used_gb) AS DOUBLE) / count(data_used_gb) AS avg_data_usage,
        CAST(sum(sms_sent) AS DOUBLE) / count(sms_sent) AS avg_sms,
        sum(support_tickets) AS total_support_tickets,
        CAST(sum(payment_delay_days) AS DOUBLE) / count(payment_delay_days) AS avg_payment_delay,
        sum(complaints_filed) AS total_complaints,
        max(activity_date) AS last_activity_date
    FROM recent
    GROUP BY customer_id
)
SELECT
    b.customer_id, b.tenure_months, b.contract_type, b.monthly_charges, b.churned, b.churn_reason,
    coalesce(f.total_activities, 0) AS total_activities,
    coalesce(f.avg_calls, 0) AS avg_calls,
    coalesce(f.avg_data_usage, 0) AS avg_data_usage,
    coalesce(f.avg_sms, 0) AS avg_sms,
    coalesce(f.total_support_tickets, 0) AS total_support_tickets,
    coalesce(f.avg_payment_delay, 0) AS avg_payment_delay,
    coalesce(f.total_complaints, 0) AS total_complaints,
    f.last_activity_date
FROM base AS b
LEFT JOIN feats AS f ON f.customer_id = b.customer_id
WHERE b.customer_id IS NOT NULL
