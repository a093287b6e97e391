-- uses: base
SELECT
    cohort_month, total_customers,
    CAST(CAST((20000 * n1 + total_customers) // (2 * total_customers) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS retention_rate_1m,
    CAST(CAST((20000 * n3 + total_customers) // (2 * total_customers) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS retention_rate_3m,
    CAST(CAST((20000 * n6 + total_customers) // (2 * total_customers) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS retention_rate_6m,
    CAST(CAST((20000 * n12 + total_customers) // (2 * total_customers) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS retention_rate_12m
FROM (
    SELECT
        CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month,
        count(DISTINCT customer_id) AS total_customers,
        count(DISTINCT CASE WHEN tenure_months >= 1 THEN customer_id END) AS n1,
        count(DISTINCT CASE WHEN tenure_months >= 3 THEN customer_id END) AS n3,
        count(DISTINCT CASE WHEN tenure_months >= 6 THEN customer_id END) AS n6,
        count(DISTINCT CASE WHEN tenure_months >= 12 THEN customer_id END) AS n12
    FROM base
    GROUP BY 1
)
ORDER BY cohort_month DESC NULLS FIRST
LIMIT 10
