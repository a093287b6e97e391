-- uses: base
WITH per AS (
    SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month, count(*) AS total_signups,
           sum(CASE WHEN churned THEN 1 ELSE 0 END) AS churned_count
    FROM base
    GROUP BY 1
),
rated AS (
    SELECT *, (20000 * churned_count + total_signups) // (2 * total_signups) AS rate_h FROM per
),
lagged AS (
    SELECT *, lag(rate_h) OVER (ORDER BY cohort_month NULLS LAST) AS prev_h FROM rated
)
SELECT
    cohort_month, total_signups, churned_count,
    CAST(CAST(rate_h AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS churn_rate,
    CAST(CAST(prev_h AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS prev_month_churn,
    CAST(CAST(sign(v) * ((2 * abs(v) + total_signups) // (2 * total_signups)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(6, 2)) AS mom_change
FROM (SELECT *, 10000 * churned_count - prev_h * total_signups AS v FROM lagged)
ORDER BY cohort_month DESC NULLS FIRST
