SELECT *, CAST(date_trunc('month', activity_date) AS DATE) AS usage_month
FROM usage_activity
WHERE activity_date >= DATE '2026-01-01' AND activity_date < DATE '2026-04-01'
