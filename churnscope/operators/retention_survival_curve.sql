-- uses: base
WITH known AS (
    SELECT contract_type, tenure_months, churned FROM base WHERE churned IS NOT NULL AND tenure_months IS NOT NULL
),
months AS (
    SELECT contract_type, unnest(range(0, max(tenure_months) + 1)) AS month FROM known GROUP BY contract_type
),
curve AS (
    SELECT
        m.contract_type, m.month,
        (SELECT count(*) FROM known k WHERE k.contract_type IS NOT DISTINCT FROM m.contract_type AND k.tenure_months >= m.month) AS at_risk,
        (SELECT count(*) FROM known k WHERE k.contract_type IS NOT DISTINCT FROM m.contract_type AND k.tenure_months = m.month AND k.churned) AS exits
    FROM months m
)
SELECT
    contract_type, CAST(month AS INTEGER) AS month, at_risk, exits,
    list_reduce(
        list(CASE WHEN at_risk > 0 THEN CAST(1.0 AS DOUBLE) - exits / at_risk ELSE CAST(1.0 AS DOUBLE) END) OVER (
            PARTITION BY contract_type ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
        lambda a, b: a * b
    ) AS survival
FROM curve
ORDER BY contract_type NULLS LAST, month
