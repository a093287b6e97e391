-- uses: base
WITH agg AS (
    SELECT
        count(*) AS total,
        count(*) FILTER (churned = false) AS active,
        count(*) FILTER (churned) AS churned,
        CAST(sum(monthly_charges) * 100 AS HUGEINT) AS charge_cents,
        count(monthly_charges) AS n_charges,
        12 * coalesce(sum(monthly_charges) FILTER (churned), 0) AS at_risk
    FROM base
)
SELECT metric, value FROM (
    SELECT 1 AS pos, 'Total Customers' AS metric, CAST(total AS VARCHAR) AS value FROM agg
    UNION ALL SELECT 2, 'Active Customers', CAST(active AS VARCHAR) FROM agg
    UNION ALL SELECT 3, 'Churned Customers', CAST(churned AS VARCHAR) FROM agg
    UNION ALL SELECT 4, 'Churn Rate (%)', CAST(CAST(CAST((20000 * churned + total) // (2 * total) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS VARCHAR) FROM agg
    UNION ALL SELECT 5, 'Avg Monthly Revenue', '$' || format('{:,.2f}', CAST(CAST((2 * charge_cents + n_charges) // (2 * n_charges) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(18, 2))) FROM agg
    UNION ALL SELECT 6, 'Annual Revenue at Risk', '$' || format('{:,.2f}', at_risk) FROM agg
)
ORDER BY pos
