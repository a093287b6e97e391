SELECT
    customer_id, gender, age, married,
    coalesce(dependents, 0) AS dependents,
    education_level, occupation, city, state,
    coalesce(tenure_months, 0) AS tenure_months,
    contract_type, payment_method,
    coalesce(monthly_charges, 0) AS monthly_charges,
    coalesce(total_charges, CAST(monthly_charges * tenure_months AS DECIMAL(10, 2))) AS total_charges,
    churned, churn_date,
    coalesce(churn_reason, 'Not applicable') AS churn_reason,
    signup_date, last_login_date, created_at
FROM customers
