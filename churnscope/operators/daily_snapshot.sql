-- uses: base
SELECT
    DATE '2026-06-30' AS snapshot_date,
    total_customers,
    total_churned,
    CAST(CAST((20000 * total_churned + total_customers) // (2 * total_customers) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS churn_rate,
    CAST(CAST((2 * charge_cents + n_charges) // (2 * n_charges) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(12, 2)) AS avg_revenue_per_customer
FROM (
    SELECT
        count(*) AS total_customers,
        sum(CASE WHEN churned THEN 1 ELSE 0 END) AS total_churned,
        CAST(sum(monthly_charges) * 100 AS HUGEINT) AS charge_cents,
        count(monthly_charges) AS n_charges
    FROM base
)
