SELECT
    customer_id,
    gender,
    CASE WHEN age < 18 OR age > 100 THEN 35 ELSE age END AS age,
    married,
    coalesce(dependents, 0) AS dependents,
    education_level,
    occupation,
    city,
    state,
    abs(coalesce(tenure_months, 0)) AS tenure_months,
    contract_type,
    payment_method,
    abs(coalesce(monthly_charges, 0)) AS monthly_charges,
    coalesce(total_charges, CAST(monthly_charges * tenure_months AS DECIMAL(10, 2))) AS total_charges,
    churned,
    churn_date,
    CASE WHEN reason IN ('Price Too High', 'Price High', 'Expensive') THEN 'High Price' ELSE reason END AS churn_reason,
    signup_date,
    last_login_date,
    created_at
FROM (
    SELECT
        *,
        array_to_string(
            list_transform(
                regexp_extract_all(trim(coalesce(churn_reason, 'Not applicable'), ' '), '([\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+)'),
                lambda x: CASE WHEN regexp_matches(x, '^[\p{L}\p{Nd}]') THEN upper(x[1]) || lower(x[2:]) ELSE x END
            ),
            ''
        ) AS reason
    FROM customers
) AS c
WHERE customer_id IS NULL
   OR customer_id NOT IN (
        SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
   )
