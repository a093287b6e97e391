-- uses: base
SELECT
    contract_type,
    customers,
    churned,
    CAST(CAST((20000 * churned + customers) // (2 * customers) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS churn_rate,
    CAST(CAST((2 * charge_cents + n_charges) // (2 * n_charges) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(12, 2)) AS avg_monthly_charges
FROM (
    SELECT
        contract_type,
        count(*) AS customers,
        sum(CASE WHEN churned THEN 1 ELSE 0 END) AS churned,
        CAST(sum(monthly_charges) * 100 AS HUGEINT) AS charge_cents,
        count(monthly_charges) AS n_charges
    FROM base
    GROUP BY contract_type
)
ORDER BY churn_rate DESC, contract_type
