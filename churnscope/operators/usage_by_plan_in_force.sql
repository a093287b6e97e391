-- uses: base
WITH feed AS (
    SELECT DISTINCT customer_id, changed_at, update_id, CASE WHEN op = 'upsert' THEN contract_type END AS contract_type FROM customer_updates
),
planned AS (
    SELECT
        u.*,
        CASE
            WHEN u.customer_id IN (SELECT customer_id FROM feed) THEN f.contract_type
            ELSE (SELECT contract_type FROM base AS b WHERE b.customer_id = u.customer_id)
        END AS contract_type
    FROM (SELECT DISTINCT * FROM usage_activity WHERE activity_date IS NOT NULL) AS u
    LEFT JOIN (
        SELECT customer_id, CAST(changed_at AS DATE) AS day, arg_max({plan: contract_type}, (changed_at, update_id)).plan AS contract_type
        FROM feed GROUP BY ALL
    ) AS f
      ON f.customer_id = u.customer_id
     AND f.day = (SELECT max(CAST(changed_at AS DATE)) FROM feed AS e WHERE e.customer_id = u.customer_id AND CAST(e.changed_at AS DATE) <= u.activity_date)
)
SELECT
    CAST(date_trunc('month', activity_date) AS DATE) AS usage_month,
    contract_type,
    count(*) AS activity_rows,
    count(DISTINCT customer_id) AS active_customers,
    coalesce(sum(calls_made), 0) AS total_calls,
    CAST(coalesce(sum(data_used_gb), 0) AS DECIMAL(25, 2)) AS total_data_gb
FROM planned
GROUP BY ALL
ORDER BY usage_month, contract_type NULLS LAST
