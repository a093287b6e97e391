-- uses: base
WITH ends AS (
    SELECT customer_id, churned, CASE WHEN churned THEN churn_date ELSE DATE '2026-06-30' END AS final
    FROM base WHERE customer_id IS NOT NULL AND (NOT churned OR churned AND churn_date >= DATE '2025-10-01')
),
troubles AS (
    SELECT customer_id, activity_date AS day, 'Complaint' AS kind FROM usage_activity WHERE complaints_filed > 0
    UNION SELECT customer_id, activity_date, 'Late payment' FROM usage_activity WHERE payment_delay_days > 0
    UNION SELECT customer_id, activity_date, 'Support ticket' FROM usage_activity WHERE support_tickets > 0
),
ranked AS (
    SELECT t.*, row_number() OVER (PARTITION BY t.customer_id ORDER BY day DESC, kind DESC) AS back
    FROM troubles AS t JOIN ends AS e ON e.customer_id = t.customer_id AND t.day BETWEEN e.final - 90 AND e.final
),
found AS (
    SELECT customer_id, string_agg(kind, ' > ' ORDER BY back DESC) AS path, max(day) AS last_day FROM ranked WHERE back <= 3 GROUP BY customer_id
)
SELECT
    coalesce(path, 'None') AS path, count(*) AS customers, count(*) FILTER (WHERE churned) AS churned,
    CAST(CAST((20000 * count(*) FILTER (WHERE churned) + count(*)) // (2 * count(*)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS churn_rate,
    CAST(sum(final - last_day) FILTER (WHERE churned) AS DOUBLE) / count(last_day) FILTER (WHERE churned) AS avg_days_to_churn
FROM ends AS e LEFT JOIN found AS f ON f.customer_id = e.customer_id
GROUP BY 1
ORDER BY customers DESC, path
