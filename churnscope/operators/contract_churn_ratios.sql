-- uses: base
WITH types(contract_type) AS (VALUES ('Monthly'), ('1 Year'), ('2 Year')),
counts AS (
    SELECT t.contract_type, count(b.contract_type)::HUGEINT AS n, count(*) FILTER (WHERE b.churned)::HUGEINT AS c
    FROM types AS t LEFT JOIN base AS b ON b.contract_type = t.contract_type GROUP BY t.contract_type
)
SELECT
    a.contract_type, b.contract_type AS compared_with,
    CASE WHEN a.n > 0 AND b.c > 0 THEN CAST(CAST((200 * a.c * b.n + a.n * b.c) // (2 * a.n * b.c) AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(20, 2)) END AS churn_ratio
FROM counts AS a JOIN counts AS b ON a.contract_type <> b.contract_type
