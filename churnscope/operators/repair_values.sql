SELECT
    customer_id, gender,
    CASE WHEN age < 18 OR age > 100 THEN 35 ELSE age END AS age,
    married, dependents, education_level, occupation, city, state,
    abs(tenure_months) AS tenure_months,
    contract_type, payment_method,
    abs(monthly_charges) AS monthly_charges,
    total_charges, churned, churn_date, churn_reason, signup_date, last_login_date, created_at
FROM customers
