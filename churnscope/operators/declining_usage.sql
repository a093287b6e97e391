-- uses: declining
SELECT customer_id, latest_month, avg_monthly_decline
FROM declining
ORDER BY decline_units, customer_id NULLS LAST
LIMIT 50
