WITH feed AS (
    SELECT
        *,
        lag(churned) OVER own AS was_churned,
        lag(monthly_charges) OVER own AS old_charge,
        lag(payment_method) OVER own AS old_payment,
        list_position(['Monthly', '1 Year', '2 Year'], contract_type) AS length,
        list_position(['Monthly', '1 Year', '2 Year'], lag(contract_type) OVER own) AS old_length
    FROM (SELECT DISTINCT * FROM customer_updates WHERE op = 'upsert')
    WINDOW own AS (PARTITION BY customer_id ORDER BY changed_at, update_id)
),
judged AS (
    SELECT
        *,
        EXISTS (
            FROM feed AS l
            WHERE l.customer_id = f.customer_id AND l.churned AND (l.changed_at, l.update_id) > (f.changed_at, f.update_id)
              AND l.changed_at <= f.changed_at + INTERVAL 90 DAY
        ) AS gone
    FROM feed AS f
    WHERE NOT churned AND NOT was_churned AND changed_at < TIMESTAMP '2026-04-02'
),
kinds AS (
    SELECT 'Longer contract' AS change_kind, gone FROM judged WHERE length > old_length
    UNION ALL SELECT 'Shorter contract', gone FROM judged WHERE length < old_length
    UNION ALL SELECT 'Lower price', gone FROM judged WHERE monthly_charges < old_charge
    UNION ALL SELECT 'Higher price', gone FROM judged WHERE monthly_charges > old_charge
    UNION ALL SELECT 'New payment method', gone FROM judged WHERE payment_method <> old_payment
    UNION ALL SELECT 'No change', gone FROM judged
    WHERE coalesce(length = old_length, true)
      AND coalesce(monthly_charges = old_charge, true)
      AND coalesce(payment_method = old_payment, true)
)
SELECT
    change_kind, count(*) AS changes, count(*) FILTER (WHERE gone) AS left_90d,
    CAST(CAST((20000 * count(*) FILTER (WHERE gone) + count(*)) // (2 * count(*)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) AS churn_rate
FROM kinds
GROUP BY change_kind
ORDER BY change_kind
