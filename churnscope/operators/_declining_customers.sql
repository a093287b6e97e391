WITH monthly AS (
    SELECT customer_id, CAST(date_trunc('month', activity_date) AS DATE) AS usage_month,
           CAST(sum(data_used_gb) * 100 AS HUGEINT) AS gb_cents, count(data_used_gb) AS gb_n
    FROM (SELECT DISTINCT * FROM usage_activity WHERE activity_date >= DATE '2025-12-30')
    GROUP BY 1, 2
),
units AS (
    SELECT *, CASE WHEN gb_n > 0 THEN (2 * gb_cents * 10000000000 + gb_n) // (2 * gb_n) END AS mean_units
    FROM monthly
),
changes AS (
    SELECT *, mean_units - lag(mean_units) OVER (PARTITION BY customer_id ORDER BY usage_month) AS change_units
    FROM units
),
per_customer AS (
    SELECT customer_id, max(usage_month) AS latest_month, sum(change_units) AS change_sum, count(change_units) AS n
    FROM changes
    GROUP BY customer_id
)
SELECT
    customer_id, latest_month,
    CAST(CAST(sign(change_sum) * ((2 * abs(change_sum) + n * 10000000000) // (2 * n * 10000000000)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(12, 2)) AS avg_monthly_decline,
    CAST(change_sum AS DOUBLE) / n AS decline_units
FROM per_customer
WHERE n > 0 AND change_sum < -10000000000000 * n
