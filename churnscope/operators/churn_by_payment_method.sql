-- uses: base
SELECT
    payment_method,
    total_customers,
    CAST(CAST((2 * charge_cents + n_charges) // (2 * n_charges) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(12, 2)) AS avg_charge,
    CAST(CAST((20000 * churned + total_customers) // (2 * total_customers) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS churn_rate
FROM (
    SELECT
        payment_method,
        count(*) AS total_customers,
        sum(CASE WHEN churned THEN 1 ELSE 0 END) AS churned,
        CAST(sum(monthly_charges) * 100 AS HUGEINT) AS charge_cents,
        count(monthly_charges) AS n_charges
    FROM base
    GROUP BY payment_method
)
ORDER BY churn_rate DESC, payment_method
