-- uses: base, behavior, scores
SELECT
    b.customer_id,
    CASE WHEN b.age < 25 THEN '18-24' WHEN b.age < 35 THEN '25-34' WHEN b.age < 50 THEN '35-49' ELSE '50+' END AS age_group,
    CASE
        WHEN b.tenure_months < 6 THEN 'New (<6 months)'
        WHEN b.tenure_months < 12 THEN 'Recent (6-12 months)'
        WHEN b.tenure_months < 24 THEN 'Established (1-2 years)'
        ELSE 'Loyal (2+ years)'
    END AS tenure_segment,
    b.contract_type, b.payment_method, b.monthly_charges, b.churned,
    f.total_activities, f.avg_calls, f.avg_data_usage, f.last_activity_date,
    s.final_risk_score, s.risk_category
FROM base AS b
JOIN behavior AS f ON f.customer_id = b.customer_id
JOIN scores AS s ON s.customer_id = b.customer_id
WHERE b.customer_id IS NOT NULL
