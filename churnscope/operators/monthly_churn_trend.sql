-- uses: base
SELECT
    churn_month,
    churned_count,
    sum(churned_count) OVER (ORDER BY churn_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_churn
FROM (
    SELECT CAST(date_trunc('month', churn_date) AS DATE) AS churn_month, count(*) AS churned_count
    FROM base
    WHERE churned AND churn_date >= DATE '2025-06-30'
    GROUP BY 1
)
ORDER BY churn_month DESC
