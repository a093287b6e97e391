-- uses: base, behavior, scores, flags
SELECT
    s.customer_id, s.tenure_months, s.contract_type, s.monthly_charges,
    s.risk_contract_factor, s.risk_tenure_factor, s.risk_low_usage_factor, s.risk_support_factor,
    s.risk_payment_factor, s.risk_complaint_factor, s.risk_inactivity_factor,
    coalesce(f.previously_churned, false) AS previously_churned,
    s.final_risk_score, s.risk_category
FROM scores AS s
LEFT JOIN flags AS f ON f.customer_id = s.customer_id
