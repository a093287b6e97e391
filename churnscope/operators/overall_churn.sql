-- uses: base
SELECT
    total_customers,
    churned_customers,
    CAST(CAST((20000 * churned_customers + total_customers) // (2 * total_customers) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS churn_rate_percent
FROM (
    SELECT count(*) AS total_customers, sum(CASE WHEN churned THEN 1 ELSE 0 END) AS churned_customers FROM base
)
