-- uses: base
SELECT
    contract_type,
    tenure_group,
    customers,
    churned,
    CAST(CAST((20000 * churned + customers) // (2 * customers) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS churn_rate
FROM (
    SELECT
        contract_type,
        CASE
            WHEN tenure_months <= 3 THEN '0-3 months'
            WHEN tenure_months <= 6 THEN '4-6 months'
            WHEN tenure_months <= 12 THEN '7-12 months'
            WHEN tenure_months <= 24 THEN '13-24 months'
            ELSE '25+ months'
        END AS tenure_group,
        count(*) AS customers,
        sum(CASE WHEN churned THEN 1 ELSE 0 END) AS churned,
        min(tenure_months) AS lowest
    FROM base
    GROUP BY 1, 2
)
ORDER BY contract_type NULLS LAST, lowest
