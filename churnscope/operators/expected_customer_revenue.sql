-- uses: base, curve
WITH ahead AS (
    SELECT c.contract_type, c.month, list(l.survival / c.survival ORDER BY k) AS stays
    FROM curve AS c
    CROSS JOIN range(1, 13) AS months(k)
    JOIN curve AS l
      ON l.contract_type IS NOT DISTINCT FROM c.contract_type
     AND l.month = least(c.month + k, (SELECT max(month) FROM curve AS e WHERE e.contract_type IS NOT DISTINCT FROM c.contract_type))
    WHERE c.survival > 0
    GROUP BY ALL
)
SELECT
    customer_id, b.contract_type, tenure_months, monthly_charges,
    stays[12] AS retention_12m,
    CAST(monthly_charges AS DOUBLE) * list_reduce(stays, lambda x, y: x + y) AS expected_revenue
FROM base AS b
LEFT JOIN ahead AS a ON a.contract_type IS NOT DISTINCT FROM b.contract_type AND a.month = b.tenure_months
WHERE customer_id IS NOT NULL AND NOT churned
