-- uses: base
SELECT customer_id, signup_date, monthly_charges, running_ltv, spend_rank, spending_decile
FROM (
    SELECT
        customer_id, signup_date, monthly_charges,
        CAST(monthly_charges AS DECIMAL(20, 2)) AS running_ltv,
        rank() OVER (ORDER BY monthly_charges DESC) AS spend_rank,
        ntile(10) OVER (ORDER BY monthly_charges, customer_id) AS spending_decile
    FROM base
    WHERE churned = false AND customer_id IS NOT NULL
)
ORDER BY spend_rank, customer_id
LIMIT 20
