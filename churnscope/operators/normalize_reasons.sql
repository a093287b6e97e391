SELECT
    customer_id, gender, age, married, dependents, education_level, occupation, city, state,
    tenure_months, contract_type, payment_method, monthly_charges, total_charges, churned, churn_date,
    CASE WHEN churn_reason IS NULL THEN NULL ELSE array_to_string(
        list_transform(
            regexp_extract_all(trim(churn_reason, ' '), '([\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+)'),
            lambda x: CASE WHEN regexp_matches(x, '^[\p{L}\p{Nd}]') THEN upper(x[1]) || lower(x[2:]) ELSE x END
        ),
        ''
    ) END AS churn_reason,
    signup_date, last_login_date, created_at
FROM customers
