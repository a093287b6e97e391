-- uses: base
WITH days AS (
    SELECT unnest([DATE '2025-09-30', DATE '2025-10-31', DATE '2025-11-30', DATE '2025-12-31',
                   DATE '2026-01-31', DATE '2026-02-28', DATE '2026-03-31']) AS as_of
),
people AS (
    SELECT d.as_of, b.*, datediff('month', b.signup_date, d.as_of) AS tenure
    FROM days AS d
    JOIN base AS b ON b.customer_id IS NOT NULL AND b.signup_date <= d.as_of AND (NOT b.churned OR b.churned AND b.churn_date > d.as_of)
),
feats AS (
    SELECT
        d.as_of, u.customer_id,
        CAST(sum(calls_made) AS DOUBLE) / count(calls_made) AS calls,
        CAST(sum(payment_delay_days) AS DOUBLE) / count(payment_delay_days) AS delay,
        sum(support_tickets) AS tickets,
        sum(complaints_filed) AS complaints,
        max(activity_date) AS last_day
    FROM days AS d
    JOIN (SELECT DISTINCT * FROM usage_activity) AS u ON u.activity_date <= d.as_of AND u.activity_date >= d.as_of - 90
    GROUP BY d.as_of, u.customer_id
),
scored AS (
    SELECT
        p.as_of, p.churned AND p.churn_date <= p.as_of + 90 AS gone,
        least(10, (50
            + 25 * CASE contract_type WHEN 'Monthly' THEN 9 WHEN '1 Year' THEN 4 ELSE 1 END
            + 20 * CASE WHEN tenure < 3 THEN 10 WHEN tenure < 6 THEN 8 WHEN tenure < 12 THEN 5 WHEN tenure < 24 THEN 3 ELSE 1 END
            + 15 * CASE WHEN coalesce(calls, 0) < 10 THEN 8 WHEN coalesce(calls, 0) < 30 THEN 4 ELSE 1 END
            + 15 * CASE WHEN tickets > 5 THEN 10 WHEN tickets > 2 THEN 6 WHEN tickets > 0 THEN 3 ELSE 0 END
            + 15 * CASE WHEN delay > 15 THEN 10 WHEN delay > 7 THEN 6 WHEN delay > 0 THEN 3 ELSE 0 END
            + 5 * CASE WHEN complaints > 2 THEN 10 WHEN complaints > 0 THEN 5 ELSE 0 END
            + 5 * CASE WHEN last_day IS NULL THEN 10 WHEN p.as_of - last_day > 30 THEN 9 WHEN p.as_of - last_day > 14 THEN 5 ELSE 0 END
        ) // 100) AS score
    FROM people AS p
    LEFT JOIN feats AS f ON f.as_of = p.as_of AND f.customer_id = p.customer_id
)
SELECT
    as_of, risk_category, customers, churned_90d,
    CAST(CAST((20000 * churned_90d + customers) // (2 * customers) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS churn_rate
FROM (
    SELECT
        as_of,
        CASE WHEN score >= 8 THEN 'Critical' WHEN score >= 6 THEN 'High' WHEN score >= 4 THEN 'Medium' ELSE 'Low' END AS risk_category,
        count(*) AS customers,
        count(*) FILTER (WHERE gone) AS churned_90d
    FROM scored
    GROUP BY ALL
)
ORDER BY as_of, risk_category
