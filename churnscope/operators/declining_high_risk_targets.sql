-- uses: base, behavior, scores, declining
SELECT d.customer_id, d.avg_monthly_decline, s.final_risk_score, s.risk_category, b.monthly_charges
FROM declining AS d
JOIN scores AS s ON s.customer_id = d.customer_id
JOIN base AS b ON b.customer_id = d.customer_id
WHERE b.churned = false AND s.final_risk_score >= 6
ORDER BY d.decline_units, d.customer_id
