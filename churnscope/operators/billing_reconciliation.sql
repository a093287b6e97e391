-- uses: base
WITH bills AS (
    SELECT customer_id, CAST(date_trunc('month', billing_month) AS DATE) AS month, coalesce(sum(amount_due), 0) AS billed
    FROM (SELECT DISTINCT * FROM billing_history WHERE billing_month IS NOT NULL) GROUP BY ALL
),
months AS (
    SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM bills
),
judged AS (
    SELECT * FROM base
    WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL AND monthly_charges > 0 AND (NOT churned OR churned AND churn_date IS NOT NULL)
),
customer_months AS (
    SELECT
        j.customer_id, m.month, b.billed,
        CASE WHEN m.month >= date_trunc('month', signup_date) AND (NOT churned OR m.month <= churn_date) THEN monthly_charges END AS price
    FROM judged AS j CROSS JOIN months AS m
    LEFT JOIN bills AS b ON b.customer_id = j.customer_id AND b.month = m.month
),
findings AS (
    SELECT customer_id, month, 'Unknown customer' AS finding, 0 AS price, billed
    FROM bills AS b WHERE customer_id IS NULL OR NOT EXISTS (FROM customers AS c WHERE c.customer_id = b.customer_id)
    UNION ALL
    SELECT
        customer_id, month,
        CASE WHEN price IS NULL THEN 'Not subscribed' WHEN billed IS NULL THEN 'Not billed' WHEN billed < price THEN 'Below price' ELSE 'Above price' END,
        coalesce(price, 0), coalesce(billed, 0)
    FROM customer_months WHERE price IS DISTINCT FROM billed
)
SELECT
    customer_id, month AS billing_month, finding,
    CAST(price AS DECIMAL(10, 2)) AS expected, CAST(billed AS DECIMAL(20, 2)) AS billed, CAST(billed - price AS DECIMAL(21, 2)) AS difference
FROM findings
