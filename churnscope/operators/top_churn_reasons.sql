-- uses: base
SELECT
    churn_reason,
    churned_customers,
    CAST(CAST((20000 * churned_customers + all_churned) // (2 * all_churned) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS percentage_of_churn
FROM (
    SELECT churn_reason, count(*) AS churned_customers, sum(count(*)) OVER () AS all_churned
    FROM base
    WHERE churned
    GROUP BY churn_reason
)
ORDER BY churned_customers DESC, churn_reason
LIMIT 5
