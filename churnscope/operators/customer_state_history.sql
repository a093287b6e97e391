SELECT
    customer_id, update_id, op, contract_type, payment_method, monthly_charges, churned,
    changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at, update_id) AS valid_to,
    row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1 AS is_current
FROM (SELECT DISTINCT * FROM customer_updates)
