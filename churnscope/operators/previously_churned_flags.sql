WITH ups AS (
    SELECT DISTINCT * FROM customer_updates WHERE op = 'upsert'
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at, update_id) AS pos FROM ups
)
SELECT
    customer_id,
    count(*) FILTER (WHERE churned) AS churn_updates,
    coalesce(min(pos) FILTER (WHERE churned) < max(pos) FILTER (WHERE churned = false), false) AS previously_churned
FROM ordered
GROUP BY customer_id
