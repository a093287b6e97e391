-- uses: base
WITH last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) AS rn
        FROM (SELECT DISTINCT * FROM customer_updates)
    ) WHERE rn = 1
),
current AS (
    SELECT * FROM base WHERE customer_id IS NOT NULL
)
SELECT
    coalesce(c.customer_id, l.customer_id) AS customer_id,
    c.gender, c.age, c.married, c.dependents, c.education_level, c.occupation, c.city, c.state,
    CASE WHEN l.op = 'upsert' THEN l.tenure_months ELSE c.tenure_months END AS tenure_months,
    CASE WHEN l.op = 'upsert' THEN l.contract_type ELSE c.contract_type END AS contract_type,
    CASE WHEN l.op = 'upsert' THEN l.payment_method ELSE c.payment_method END AS payment_method,
    CASE WHEN l.op = 'upsert' THEN l.monthly_charges ELSE c.monthly_charges END AS monthly_charges,
    c.total_charges,
    CASE WHEN l.op = 'upsert' THEN l.churned ELSE c.churned END AS churned,
    CASE WHEN l.op = 'upsert' THEN l.churn_date ELSE c.churn_date END AS churn_date,
    CASE WHEN l.op = 'upsert' THEN l.churn_reason ELSE c.churn_reason END AS churn_reason,
    c.signup_date, c.last_login_date, c.created_at
FROM current AS c
FULL OUTER JOIN last AS l ON l.customer_id = c.customer_id
WHERE l.op IS NULL OR l.op = 'upsert'
