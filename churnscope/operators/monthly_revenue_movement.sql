WITH bills AS (
    SELECT customer_id, date_trunc('month', billing_month)::DATE AS month, coalesce(sum(amount_due), 0) AS revenue
    FROM (SELECT DISTINCT * FROM billing_history)
    WHERE customer_id IS NOT NULL AND billing_month IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM bills
),
pairs AS (
    SELECT
        c.month, b.customer_id, b.revenue, p.revenue AS before,
        (SELECT min(month) FROM bills AS f WHERE f.customer_id = b.customer_id) < c.month AS known
    FROM calendar AS c
    JOIN bills AS b ON b.month = c.month
    LEFT JOIN bills AS p ON p.customer_id = b.customer_id AND p.month = c.month - INTERVAL 1 MONTH
),
gone AS (
    SELECT c.month, p.revenue
    FROM calendar AS c
    JOIN bills AS p ON p.month = c.month - INTERVAL 1 MONTH
    WHERE NOT EXISTS (FROM bills AS b WHERE b.customer_id = p.customer_id AND b.month = c.month)
)
SELECT
    c.month AS billing_month,
    CAST(coalesce((SELECT sum(revenue) FROM bills WHERE month = c.month - INTERVAL 1 MONTH), 0) AS DECIMAL(20, 2)) AS opening_revenue,
    CAST(coalesce((SELECT sum(revenue) FROM pairs WHERE month = c.month AND NOT known), 0) AS DECIMAL(20, 2)) AS new_revenue,
    CAST(coalesce((SELECT sum(revenue) FROM pairs WHERE month = c.month AND known AND before IS NULL), 0) AS DECIMAL(20, 2)) AS returned_revenue,
    CAST(coalesce((SELECT sum(revenue - before) FROM pairs WHERE month = c.month AND revenue > before), 0) AS DECIMAL(20, 2)) AS expansion,
    CAST(coalesce((SELECT sum(before - revenue) FROM pairs WHERE month = c.month AND revenue < before), 0) AS DECIMAL(20, 2)) AS contraction,
    CAST(coalesce((SELECT sum(revenue) FROM gone WHERE month = c.month), 0) AS DECIMAL(20, 2)) AS lost_revenue,
    CAST(coalesce((SELECT sum(revenue) FROM bills WHERE month = c.month), 0) AS DECIMAL(20, 2)) AS closing_revenue,
    (SELECT count(*) FROM bills WHERE month = c.month - INTERVAL 1 MONTH) AS opening_customers,
    (SELECT count(*) FROM gone WHERE month = c.month) AS lost_customers
FROM calendar AS c
ORDER BY c.month
