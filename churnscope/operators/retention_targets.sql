-- uses: base, behavior, scores
SELECT b.customer_id, b.contract_type, b.tenure_months, b.monthly_charges, s.final_risk_score, s.risk_category
FROM scores AS s
JOIN base AS b ON b.customer_id = s.customer_id
WHERE b.churned = false AND s.final_risk_score >= 7 AND b.monthly_charges > 50
ORDER BY s.final_risk_score DESC, b.monthly_charges DESC, b.customer_id
LIMIT 100
