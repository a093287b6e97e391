SELECT
    customer_id, gender, age, married, dependents, education_level, occupation, city, state,
    tenure_months, contract_type, payment_method, monthly_charges, total_charges, churned, churn_date,
    CASE WHEN churn_reason IN ('Price Too High', 'Price High', 'Expensive') THEN 'High Price' ELSE churn_reason END AS churn_reason,
    signup_date, last_login_date, created_at
FROM customers
