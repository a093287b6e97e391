-- uses: base, behavior, scores
SELECT
    s.customer_id, s.final_risk_score, s.risk_category, s.contract_type, s.tenure_months, s.monthly_charges,
    b.churned, b.churn_reason
FROM scores AS s
JOIN base AS b ON b.customer_id = s.customer_id
WHERE s.final_risk_score >= 6 AND b.churned = false
ORDER BY s.final_risk_score DESC, s.customer_id
