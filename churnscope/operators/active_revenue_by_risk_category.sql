-- uses: base, behavior, scores
SELECT
    risk_category,
    active_customers,
    annual_revenue,
    CAST(CAST((20000 * rev_cents + all_cents) // (2 * all_cents) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS share_percent
FROM (
    SELECT
        risk_category, active_customers, annual_revenue,
        CAST(annual_revenue * 100 AS HUGEINT) AS rev_cents,
        CAST(sum(annual_revenue) OVER () * 100 AS HUGEINT) AS all_cents
    FROM (
        SELECT s.risk_category, count(*) AS active_customers, CAST(12 * sum(b.monthly_charges) AS DECIMAL(24, 2)) AS annual_revenue
        FROM scores AS s JOIN base AS b ON b.customer_id = s.customer_id
        WHERE b.churned = false
        GROUP BY s.risk_category
    )
)
ORDER BY risk_category
