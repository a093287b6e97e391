-- uses: scores
WITH bills AS (
    SELECT
        customer_id, count(*) AS n,
        count(*) FILTER (WHERE lower(trim(payment_status, ' ')) = 'default') AS d,
        count(*) FILTER (WHERE lower(trim(payment_status, ' ')) = 'late') AS l
    FROM (SELECT DISTINCT * FROM billing_history) WHERE customer_id IS NOT NULL GROUP BY customer_id
),
factored AS (
    SELECT
        s.*, coalesce(d / n, 0) AS default_share, coalesce(l / n, 0) AS late_share,
        CASE WHEN d / n > 0.25 THEN 10 WHEN d > 0 OR l / n > 0.5 THEN 6 WHEN l > 0 THEN 3 ELSE 0 END AS history
    FROM scores AS s LEFT JOIN bills AS b ON b.customer_id = s.customer_id
),
rescored AS (
    SELECT *, least(10, (50 + 25 * risk_contract_factor + 20 * risk_tenure_factor + 15 * risk_low_usage_factor + 15 * risk_support_factor
        + 15 * risk_payment_factor + 5 * risk_complaint_factor + 5 * risk_inactivity_factor + 10 * history) // 100) AS score
    FROM factored
)
SELECT
    customer_id, tenure_months, contract_type, monthly_charges,
    risk_contract_factor, risk_tenure_factor, risk_low_usage_factor, risk_support_factor, risk_payment_factor, risk_complaint_factor, risk_inactivity_factor,
    default_share, late_share, history AS risk_payment_history_factor, previously_churned, score AS final_risk_score,
    CASE WHEN score >= 8 THEN 'Critical' WHEN score >= 6 THEN 'High' WHEN score >= 4 THEN 'Medium' ELSE 'Low' END AS risk_category
FROM rescored
