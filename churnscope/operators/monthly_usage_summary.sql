SELECT
    CAST(date_trunc('month', activity_date) AS DATE) AS usage_month,
    count(*) AS activity_rows,
    count(DISTINCT customer_id) AS active_customers,
    coalesce(sum(calls_made), 0) AS total_calls,
    CAST(coalesce(sum(data_used_gb), 0) AS DECIMAL(25, 2)) AS total_data_gb,
    coalesce(sum(sms_sent), 0) AS total_sms,
    coalesce(sum(support_tickets), 0) AS total_support_tickets,
    coalesce(sum(complaints_filed), 0) AS total_complaints
FROM (SELECT DISTINCT * FROM usage_activity WHERE activity_date IS NOT NULL)
GROUP BY 1
ORDER BY 1
