WITH monthly AS (
    SELECT customer_id, CAST(date_trunc('month', activity_date) AS DATE) AS usage_month,
           CAST(CAST(sum(data_used_gb) * 100 AS HUGEINT) AS DOUBLE) / (CAST(count(data_used_gb) AS DOUBLE) * 100.0) AS avg_data_usage
    FROM (SELECT DISTINCT * FROM usage_activity WHERE activity_date >= DATE '2025-12-30')
    GROUP BY 1, 2
)
SELECT
    customer_id, usage_month, avg_data_usage,
    lag(avg_data_usage) OVER (PARTITION BY customer_id ORDER BY usage_month) AS prev_month_usage,
    avg_data_usage - lag(avg_data_usage) OVER (PARTITION BY customer_id ORDER BY usage_month) AS usage_change
FROM monthly
