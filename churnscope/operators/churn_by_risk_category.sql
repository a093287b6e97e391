-- uses: base, behavior, scores
SELECT
    risk_category,
    customers,
    churned,
    CAST(CAST((20000 * churned + customers) // (2 * customers) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS churn_rate,
    CAST(CAST((200 * score_sum + customers) // (2 * customers) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(6, 2)) AS avg_score
FROM (
    SELECT s.risk_category, count(*) AS customers, sum(CASE WHEN b.churned THEN 1 ELSE 0 END) AS churned,
           sum(s.final_risk_score) AS score_sum
    FROM scores AS s JOIN base AS b ON b.customer_id = s.customer_id
    GROUP BY s.risk_category
)
ORDER BY risk_category
